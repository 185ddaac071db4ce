-- Every day that a two-digit year can name, with a margin.
WITH flags AS (
    SELECT range::DATE AS day,
           isodow(range) > 5 AS is_weekend,
           range::DATE IN (SELECT day FROM market_closures WHERE region_code = 'CAN') AS can_closed,
           range::DATE IN (SELECT day FROM market_closures WHERE region_code = 'USA') AS usa_closed
    FROM range(DATE '1968-01-01', DATE '2070-01-01', INTERVAL 1 DAY)
), days AS (
    SELECT *, NOT (is_weekend OR (can_closed AND usa_closed)) AS is_business_day FROM flags
)
SELECT *, coalesce(max(day) FILTER (is_business_day) OVER month_before, day - 1) AS previous_business_day
FROM days
WINDOW month_before AS (ORDER BY day ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING)
