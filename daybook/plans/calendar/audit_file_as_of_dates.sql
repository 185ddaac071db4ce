WITH stamps AS (
    SELECT DISTINCT table_name, $file_date(__source_file) AS file_date, __data_as_of_date AS as_of
    FROM (SELECT DISTINCT table_name, __source_file, __data_as_of_date FROM extract_rows)
), checked AS (
    SELECT s.*, unnest([
        if(is_business_day AND as_of IS NULL, 'as_of_missing', NULL),
        if(NOT is_business_day AND as_of IS NOT NULL, 'as_of_on_non_extract_day', NULL),
        if(as_of >= file_date, 'as_of_not_before_file', NULL),
        if(as_of < file_date - 14, 'lag_over_limit', NULL),
        if(EXISTS (SELECT 1 FROM stamps e
                   WHERE e.table_name = s.table_name AND e.file_date < s.file_date AND e.as_of > s.as_of),
           'not_monotonic', NULL),
        if(as_of <> previous_business_day, 'differs_from_calendar', NULL)
    ]) AS audit_name
    FROM stamps s JOIN all_days ON day = file_date
)
SELECT table_name, file_date, as_of AS data_as_of_date, audit_name FROM checked WHERE audit_name IS NOT NULL
