SELECT DISTINCT $mdy(holiday_date) AS day, region_code
FROM bronze_holidays
WHERE __source_file = (SELECT max(__source_file) FROM bronze_holidays)
  AND type_code = 'B' AND region_code IN ('CAN', 'USA') AND day IS NOT NULL
