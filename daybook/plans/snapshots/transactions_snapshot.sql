SELECT * EXCLUDE (__source_file, __line_number) FROM kept_entries
