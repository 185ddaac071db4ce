WITH cells AS MATERIALIZED (
    UNPIVOT (SELECT model, day, client_code::TEXT AS client_code, account_number, other_side_account_number, cusip
             FROM snapshot_rows)
    ON COLUMNS(* EXCLUDE (model, day)) INTO NAME name VALUE key_value
)
SELECT child_model, child_column, parent_model, c.day AS audit_date, c.key_value, count(*) AS orphan_rows
FROM cells c
JOIN foreign_key_checks ON c.model = child_model AND c.name = child_column
ANTI JOIN cells p ON p.model = parent_model AND p.name = parent_column AND p.day = c.day AND p.key_value = c.key_value
GROUP BY ALL
