WITH raw AS (
    SELECT DISTINCT *, upper(cost) AS upper_cost, $mdy(cost_status_asof_date) AS short_date FROM bronze_positions
), typed AS (
    SELECT __source_file, __ingested_at, __line_number, $minus(current_quantity) AS current_quantity,
           $credit(upper_cost) AS cost, if($upper(memo_only) IN ('T', 'F'), NULL, $bool(memo_only)) AS memo_only,
           if(length($upper(cost_status)) > 8 OR $upper(cost_status) IN ('', 'NULL', 'N/A', 'NA'), NULL,
              $upper(cost_status)) AS cost_status,
           coalesce($mdyyyy(cost_status_asof_date), (short_date - to_years(if(year(short_date) > 2026, 100, 0)))::DATE)
               AS cost_status_asof_date,
           [cost, cost_status, cost_status_asof_date, current_quantity, memo_only] AS texts
    FROM raw
)
SELECT * EXCLUDE (texts),
       [{source_column: ['cost', 'cost_status', 'cost_status_asof_date', 'current_quantity', 'memo_only'][i],
         target_type: ['decimal', 'string', 'date', 'decimal', 'boolean'][i], source_value: texts[i]}
        FOR i IN [1, 2, 3, 4, 5]
        IF $upper(texts[i]) NOT IN ('', 'NULL', 'N/A', 'NA') AND [cost IS NULL, cost_status IS NULL,
            cost_status_asof_date IS NULL, current_quantity IS NULL, memo_only IS NULL][i]] AS errors
FROM typed
