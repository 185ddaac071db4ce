SELECT * EXCLUDE (__source_file, __line_number) FROM client_versions QUALIFY $newest(client_code, __data_as_of_date)
