WITH checks(child_model, child_column, parent_model) AS (
    VALUES ('documents', 'client_code', 'clients'), ('insider_records', 'client_code', 'clients'),
           ('insider_records', 'cusip', 'securities'), ('accounts_fee_data', 'account_number', 'accounts'),
           ('accounts_fee_data', 'group_id', 'fee_groups')
), raw(source, day, name, text) AS (
    SELECT source_name, data_as_of_date, unnest(map_keys(f)), unnest(map_values(f)) FROM loaded_records
    UNION ALL SELECT 'clients', __data_as_of_date, 'client_code', client_code FROM bronze_clients
    UNION ALL SELECT 'accounts', __data_as_of_date, 'account_number', account_number FROM bronze_accounts
    UNION ALL SELECT 'securities', __data_as_of_date, 'cusip', cusip FROM bronze_securities
), typed AS MATERIALIZED (
    SELECT *, CASE name WHEN 'cusip' THEN $upper(text) WHEN 'account_number' THEN $acct(text)
                        ELSE $int(text)::TEXT END AS key_value
    FROM raw WHERE name IN (SELECT child_column FROM checks) AND day IN (SELECT day FROM period_days)
)
SELECT child_model, child_column, parent_model, c.day AS audit_date, c.key_value, count(*) AS orphan_rows
FROM typed c
JOIN checks ON c.source = child_model AND c.name = child_column
ANTI JOIN typed p ON p.source = parent_model AND p.name = c.name AND p.day = c.day AND p.key_value = c.key_value
WHERE c.key_value IS NOT NULL GROUP BY ALL
