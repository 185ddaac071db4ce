WITH typed AS (
    SELECT $int(client_code) AS client_code, $past_mdy(date_met) AS date_met, $num(income) AS income,
           $num(net_worth) AS net_worth, $num(fixed_assets) AS fixed_assets,
           __ingested_at, __data_as_of_date, __source_file, __line_number
    FROM readable_rows WHERE table_name = 'bronze_kyc_information'
)
SELECT * EXCLUDE (__source_file, __line_number) FROM typed QUALIFY $newest(client_code, __data_as_of_date)
