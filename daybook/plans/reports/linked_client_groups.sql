WITH RECURSIVE clients AS MATERIALIZED (
    SELECT * FROM clients_snapshot
    QUALIFY __data_as_of_date = max(__data_as_of_date) OVER () AND client_code IS NOT NULL
), persons AS (
    SELECT client_code, trim(sin, ' ') AS sin FROM clients
    UNION SELECT client_code, trim(p.sin, ' ')
    FROM associated_parties_snapshot p JOIN clients USING (client_code, __data_as_of_date) WHERE p.status = 'ACTIVE'
), ties AS MATERIALIZED (
    SELECT client_code, 's' || sin AS tie FROM persons WHERE sin NOT IN ('', '000000000')
    UNION SELECT client_code, 'h' || household_id FROM clients
), reached AS (
    SELECT client_code, client_code AS other FROM clients
    UNION
    SELECT r.client_code, b.client_code FROM reached r JOIN ties a ON a.client_code = other JOIN ties b USING (tie)
)
SELECT client_code, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY client_code
