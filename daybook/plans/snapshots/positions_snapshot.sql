SELECT * EXCLUDE (__source_file, __line_number) FROM position_versions
QUALIFY $newest(account_number, cusip, __data_as_of_date)
