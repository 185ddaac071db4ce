WITH delivered AS (
    SELECT $file_date(__source_file) AS day FROM (SELECT DISTINCT __source_file FROM bronze_transactions)
), days AS (
    SELECT *, concat_ws('; ', if(is_weekend, 'weekend', NULL),
                        if(can_closed AND usa_closed, 'both CAN & USA markets closed (Type=B)', NULL)) AS why
    FROM all_days
    WHERE day BETWEEN (SELECT min(day) - 60 FROM delivered) AND (SELECT max(day) + 60 FROM delivered)
), dated AS (
    SELECT d.*, (SELECT max(p.day) FROM days p WHERE p.day < d.day AND p.is_business_day AND d.is_business_day) AS as_of
    FROM days d
)
SELECT day AS snapshot_date, as_of AS data_as_of_date, (day - as_of)::INT AS lag_days,
       CASE WHEN NOT is_business_day THEN 'no_extract' WHEN as_of IS NULL THEN 'no_prior'
            WHEN lag_days = 1 THEN 'normal' ELSE 'delayed' END AS kind,
       (SELECT string_agg(s.day || ' (' || s.why || ')', ', ' ORDER BY s.day)
        FROM days s WHERE s.day > dated.as_of AND s.day < dated.day) AS skipped_details
FROM dated
