-- Within one set of values, consecutive days keep the difference between the two numberings constant.
WITH days AS (
    SELECT __data_as_of_date, row_number() OVER by_day AS day_no, lead(__data_as_of_date) OVER by_day AS next_day
    FROM (SELECT DISTINCT __data_as_of_date FROM accounts_snapshot) WINDOW by_day AS (ORDER BY __data_as_of_date)
), states AS (
    SELECT struct_pack(*COLUMNS('^[a-z]')) AS state, __data_as_of_date FROM accounts_snapshot
    WHERE account_number IS NOT NULL
), islands AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY state ORDER BY day_no) AS island
    FROM states JOIN days USING (__data_as_of_date)
)
SELECT state.*, valid_from, valid_to
FROM (SELECT state, min(__data_as_of_date) AS valid_from, arg_max_null(next_day, day_no) AS valid_to
      FROM islands GROUP BY state, island)
