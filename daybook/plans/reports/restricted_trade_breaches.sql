SELECT trade_number, process_date, t.account_number, a.client_code, action, count(*) AS breach_count,
       min(if(action = 'B', buy_effect, sell_effect)) AS worst_effect,
       list_sort(list_distinct(list(restriction_code))) AS restriction_codes
FROM detailed_trades t
JOIN accounts_snapshot a ON a.account_number = t.account_number AND a.__data_as_of_date = process_date
LEFT JOIN securities_snapshot s ON s.cusip = t.cusip AND s.__data_as_of_date = process_date
JOIN restrictions_snapshot r ON r.client_code = a.client_code AND r.__data_as_of_date = process_date
WHERE (r.account_number IS NULL OR r.account_number = t.account_number)
  AND (r.security_class_code IS NULL OR r.security_class_code = s.security_class_code)
  AND CASE action WHEN 'B' THEN buy_effect WHEN 'S' THEN sell_effect END IS NOT NULL
GROUP BY ALL
