WITH typed AS (
    SELECT $upper(cusip) AS cusip, market AS market_code, status AS status_code, security_class_code, security_name,
           isin, $cur(currency) AS currency_code, $bool(is_able_to_trade) AS is_able_to_trade, call_put_indicator,
           primary_symbol, $upper(underlying_cusip) AS underlying_cusip, underlying_symbol,
           $num(strike_price) AS strike_price, $mdyyyy(expiry_date) AS expiry_date, incorporation_country_code,
           $bool(is_us_eci) AS is_us_eci, $num(price_factor) AS price_factor, $num(ask_price) AS ask_price,
           $num(bid_price) AS bid_price, $num(last_trade_price) AS last_trade_price,
           $bool(is_cds_eligible) AS is_cds_eligible, $bool(is_convertible) AS is_convertible, price_status_code,
           price_source, $num(loan_value_long_1) AS loan_value_long_1, $num(loan_value_long_2) AS loan_value_long_2,
           $num(loan_value_long_3) AS loan_value_long_3, $num(loan_value_short_1) AS loan_value_short_1,
           $num(loan_value_short_2) AS loan_value_short_2, $num(loan_value_short_3) AS loan_value_short_3,
           $bool(has_manual_price) AS has_manual_price, $bool(has_reduced_margin) AS has_reduced_margin,
           $bool(trades_options) AS trades_options, comment,
           __ingested_at, __data_as_of_date, __source_file, __line_number
    FROM readable_rows WHERE table_name = 'bronze_securities'
)
SELECT * EXCLUDE (__source_file, __line_number) FROM typed QUALIFY $newest(cusip, __data_as_of_date)
