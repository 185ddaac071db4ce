WITH counted(model, audit_name, is_blocking, step, failing_rows) AS (
    SELECT child_model, 'fk_' || child_column, false, 0, coalesce(sum(orphan_rows), 0)::BIGINT
    FROM foreign_key_checks LEFT JOIN audit_foreign_keys_same_day USING (child_model, child_column)
    GROUP BY child_model, child_column
    UNION ALL SELECT 'transactions_enriched', 'audit_required_transaction_fields', true, 1, count(*)
              FROM audit_required_transaction_fields
    UNION ALL SELECT 'cancellation_pairs', 'audit_pairs_one_to_one', true, 2, count(*) FROM audit_pairs_one_to_one
    UNION ALL SELECT 'cancellation_pairs', 'audit_pairs_net_to_zero', true, 2, count(*) FROM audit_pairs_net_to_zero
    UNION ALL SELECT 'cancellation_keys', 'audit_cancelled_rows_pairable', false, 3, count(*)
              FROM audit_cancelled_rows_pairable
    UNION ALL SELECT 'cancellation_keys', 'keys_are_distinct', true, 3, count(*) - count(DISTINCT cancel_match_key)
              FROM cancellation_keys
)
SELECT * EXCLUDE (step), if(failing_rows = 0, 'PASS', if(is_blocking, 'BLOCK', 'WARN')) AS outcome,
       NOT bool_or(is_blocking AND failing_rows > 0) OVER (ORDER BY step) AS model_published
FROM counted
