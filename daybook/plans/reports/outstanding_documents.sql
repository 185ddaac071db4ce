WITH latest AS (
    SELECT *, $int(f['client_code']) AS client_code, f['code'] AS code
    FROM loaded_records WHERE source_name = 'documents' QUALIFY data_as_of_date = max(data_as_of_date) OVER ()
), owed AS (
    SELECT client_code, code, data_as_of_date AS as_of_date, $loose(f['date_requested']) AS date_requested
    FROM latest WHERE client_code IS NOT NULL AND code IS NOT NULL
    QUALIFY $last_delivered(client_code, code) AND $loose(f['date_received']) IS NULL
)
SELECT owed.*, (as_of_date - date_requested)::INT AS days_outstanding, ia_code, status AS client_status
FROM owed LEFT JOIN clients_snapshot c ON c.client_code = owed.client_code AND __data_as_of_date = as_of_date
