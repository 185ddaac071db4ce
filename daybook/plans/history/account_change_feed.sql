WITH days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous
    FROM (SELECT DISTINCT __data_as_of_date AS day FROM accounts_snapshot)
), cells AS (
    UNPIVOT (SELECT account_number AS account, __data_as_of_date AS day,
           coalesce('=' || COLUMNS('^[a-z].*')::TEXT, '') AS '\0'
             FROM accounts_snapshot WHERE account_number IS NOT NULL)
    ON COLUMNS(* EXCLUDE (account, day)) INTO NAME name VALUE now
), differing AS (
    SELECT * FROM cells
    FULL JOIN (SELECT account, days.day, name, now AS earlier FROM cells JOIN days ON cells.day = previous)
         USING (account, day, name)
    WHERE now IS DISTINCT FROM earlier
)
SELECT account AS account_number, day AS as_of_date, previous AS previous_date,
       CASE WHEN count(earlier) = 0 THEN 'INSERT' WHEN count(now) = 0 THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
       if(change_type = 'UPDATE', list(name ORDER BY name), []) AS changed_columns
FROM differing JOIN days USING (day) WHERE previous IS NOT NULL GROUP BY account, day, previous
