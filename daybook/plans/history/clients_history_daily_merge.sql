WITH days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous
    FROM (SELECT DISTINCT __data_as_of_date AS day FROM clients_snapshot)
), states AS (
    SELECT client_code, __data_as_of_date AS day, struct_pack(*COLUMNS('^[a-z]')) AS state,
           min(__data_as_of_date) OVER (PARTITION BY client_code) AS first_day
    FROM clients_snapshot WHERE client_code IS NOT NULL
), compared AS (
    SELECT * FROM states
    FULL JOIN (SELECT client_code, days.day, state AS earlier FROM states JOIN days ON states.day = previous)
         USING (client_code, day)
)
SELECT day AS as_of_date, count(*) FILTER (day = first_day) AS inserted,
       count(*) FILTER (day > first_day AND earlier IS NULL) AS returned,
       count(earlier) FILTER (state IS NOT NULL AND state IS DISTINCT FROM earlier) AS changed,
       count(earlier) FILTER (state IS NOT DISTINCT FROM earlier) AS unchanged,
       count(earlier) FILTER (state IS NULL) AS deleted, count(state) AS open_versions,
       (SELECT count(*) FROM clients_history WHERE valid_from <= day) AS total_versions
FROM days LEFT JOIN compared USING (day) GROUP BY day
