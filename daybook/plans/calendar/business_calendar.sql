SELECT day AS calendar_date, * EXCLUDE (day)
FROM all_days
WHERE year(day) BETWEEN (SELECT year(min(day)) FROM market_closures) AND (SELECT year(max(day)) FROM market_closures)
