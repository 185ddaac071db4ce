WITH RECURSIVE securities AS MATERIALIZED (
    SELECT cusip, underlying_cusip FROM securities_snapshot
    QUALIFY __data_as_of_date = max(__data_as_of_date) OVER () AND cusip IS NOT NULL
), walks AS (
    SELECT cusip, [cusip] AS path FROM securities
    UNION ALL
    SELECT w.cusip, list_append(path, underlying_cusip)
    FROM walks w JOIN securities s ON s.cusip = path[-1] WHERE NOT list_contains(path, underlying_cusip)
)
SELECT w.cusip, if(underlying_cusip IS NULL, path[-1], NULL) AS root_cusip,
       if(underlying_cusip IS NULL, len(path) - 1, NULL)::INT AS depth,
       CASE WHEN s.cusip IS NULL THEN 'DANGLING' WHEN underlying_cusip IS NULL THEN 'ROOT' ELSE 'CYCLE' END AS outcome
FROM (SELECT cusip, arg_max(path, len(path)) AS path FROM walks GROUP BY cusip) w
LEFT JOIN securities s ON s.cusip = path[-1]
