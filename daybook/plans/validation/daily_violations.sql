-- One boolean column per rule, turned into rows.
WITH accounts AS (
    SELECT __data_as_of_date AS day, 'account' AS entity_type, account_number AS entity_id,
           portfolio_type_code IN ('M', 'S') AND NOT is_discretionary AS DISCRETIONARY_FLAG_001,
           (portfolio_type_code IN ('M', 'S')) IS NOT TRUE AND is_discretionary AS DISCRETIONARY_FLAG_002,
           portfolio_type_code <> 'O' AND minimum_commission_check AS MINIMUM_COMMISSION_CHECK_FLAG_001,
           portfolio_type_code IS NULL AND NOT minimum_commission_check AS MINIMUM_COMMISSION_CHECK_FLAG_002,
           a.residence_code <> c.residence_code AS RESIDENCE_CODE_001, a.ia_code <> c.ia_code AS IA_CODE_001,
           sub_type_code IS NOT NULL AND option_approval_level_code >= 3 AS OPTIONS_APPROVAL_LEVEL_CODE_001,
           opened_date IS NULL AS OPEN_DATE_001, opened_date > '2026-03-09' AS OPEN_DATE_002,
           opened_date < birth_date AS OPEN_DATE_003, opened_date < birth_date + to_years(18) AS OPEN_DATE_004,
           account_type_code = 4 AS TYPE_001,
           NOT regexp_full_match(concat(account_type_code, ' ', currency, ' ', account_number[-1]),
               '0 CAD [AIJKNOPQSTVWXYZ]|0 USD [B6RU]|2 CAD [EL]|2 USD [FM]|3 CAD G|3 USD H|4 CAD A|4 USD B')
                      AS SUFFIX_001,
           NOT regexp_full_match(concat(coalesce(sub_type_code, '-'), ' ', currency, ' ', account_number[-1]),
               '- CAD [ACEGLN]|- USD [BDFHM]|C CAD O|D CAD W|[EV] CAD Z|G CAD V|I CAD I|J CAD J|L CAD K|N CAD T|'
               || 'P CAD P|R CAD [SU]|S CAD Y|T CAD Q|X CAD X|[CINPX] USD R|[LRS] USD U|T USD 6') AS SUFFIX_002
    FROM daily_accounts_in_scope a JOIN clients_snapshot c USING (client_code, __data_as_of_date)
), clients AS (
    SELECT __data_as_of_date AS day, 'client' AS entity_type, client_code::TEXT AS entity_id,
           list_count([sin, ssn, corporate_id]) = 0 AS MISSING_DATA_001,
           is_entity AND spouse_fields > 0 AS ENTITY_001, is_entity AND birth_date IS NOT NULL AS ENTITY_002,
           is_entity AND corporate_id IS NULL AS ENTITY_003, is_entity AND party_count <= 1 AS ENTITY_004,
           NOT is_entity AND spouse_fields < 3 AND spouse_name IS NOT NULL AS NON_ENTITY_001,
           NOT is_entity AND spouse_fields < 3 AND spouse_sin IS NOT NULL AS NON_ENTITY_002,
           NOT is_entity AND spouse_fields < 3 AND spouse_birth_date IS NOT NULL AS NON_ENTITY_003,
           NOT is_entity AND corporate_id IS NOT NULL AS NON_ENTITY_004,
           NOT is_entity AND birth_date IS NULL AS NON_ENTITY_005,
           NOT is_entity AND birth_date > '2026-03-09' AS NON_ENTITY_006,
           NOT is_entity AND birth_date < '1876-03-09' AS NON_ENTITY_007
    FROM (SELECT *, list_count([spouse_name, spouse_sin, spouse_birth_date::TEXT]) AS spouse_fields
          FROM daily_clients_in_scope)
), parties AS (
    SELECT __data_as_of_date AS day, 'associated_party' AS entity_type,
           client_code || ' - ' || sequence_number AS entity_id,
           title IS NULL AS TITLE_001, (p.citizenship || p.residence_code) IS NULL AS MISSING_DATA_001,
           p.sin[1] = '9' AS SIN_001,
           sequence_number = 1 AND p.sin <> c.sin AS PRIMARY_PROCESSING_RECORD_001,
           sequence_number = 1 AND p.ssn <> c.ssn AS PRIMARY_PROCESSING_RECORD_002,
           sequence_number = 1 AND p.citizenship <> c.citizenship AS PRIMARY_PROCESSING_RECORD_003,
           sequence_number = 1 AND p.residence_code <> c.residence_code AS PRIMARY_PROCESSING_RECORD_004,
           sequence_number = 1 AND p.birth_date <> c.birth_date AS PRIMARY_PROCESSING_RECORD_005
    FROM associated_parties_snapshot p JOIN daily_clients_in_scope c USING (client_code, __data_as_of_date)
    WHERE p.status = 'ACTIVE'
), addresses AS (
    SELECT __data_as_of_date AS day, 'address' AS entity_type, client_code || ' - ' || sequence_number AS entity_id,
           list_where(['city', 'province', 'postal code'], [city IS NULL, province IS NULL, postal_code IS NULL])
                  AS gaps,
           NOT is_structured AS CAN_US_001, len(gaps) > 0 AS CAN_US_002
    FROM addresses_snapshot SEMI JOIN daily_clients_in_scope USING (client_code, __data_as_of_date)
    WHERE country IN ('CAN', 'USA')
), verdicts AS (
    UNPIVOT (FROM accounts UNION ALL BY NAME FROM clients UNION ALL BY NAME FROM parties
           UNION ALL BY NAME FROM addresses)
    ON COLUMNS('_\d{3}$') INTO NAME rule_id VALUE is_violated
)
SELECT day, gaps, upper(entity_type) || '_CODING' AS rule_group, rule_id,
       if(regexp_full_match(rule_id, 'OPEN_DATE_00[34]|TYPE_001|NON_ENTITY_00[1237]|SIN_001')
          OR (entity_type, rule_id) = ('client', 'MISSING_DATA_001'), 'WARNING', 'ERROR') AS severity,
       entity_type, entity_id
FROM verdicts WHERE is_violated
