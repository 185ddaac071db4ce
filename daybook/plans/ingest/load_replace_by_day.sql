SELECT cusip, security_name, status, last_trade_price, __source_file, __line_number, __ingested_at, __data_as_of_date
FROM bronze_securities
QUALIFY __ingested_at = max(__ingested_at) OVER (PARTITION BY __data_as_of_date)
