SELECT * EXCLUDE (__source_file, __line_number) FROM account_versions QUALIFY $newest(account_number, __data_as_of_date)
