SELECT $int(b.client_code) AS client_code, status_code, ia_code, first_name, last_name, residence_code, household_id,
       __source_file, __line_number, __ingested_at, __data_as_of_date,
       min(__ingested_at) OVER (PARTITION BY $int(b.client_code)) AS first_ingested_at
FROM bronze_clients b
WHERE $int(b.client_code) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY $int(b.client_code)
                           ORDER BY __ingested_at DESC, __source_file DESC, __line_number DESC) = 1
