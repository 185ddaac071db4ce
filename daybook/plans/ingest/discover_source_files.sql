WITH patterns(source_name, pattern) AS (
    VALUES ('transactions', 'DD_transaction_table_*.txt'), ('documents', 'DD_document_table_*.txt'),
           ('crs_records', 'DD_crs_table_*.txt'), ('insider_records', 'DD_insider_table_*.txt'),
           ('fee_groups', 'DD_fee_group_table*.txt'), ('accounts_fee_data', 'DD_fee_account_table_*.txt'),
           ('exchange_rates', 'DD_exchange_rate_table_*.txt')
), files AS (
    SELECT file_name, modified_at, sum(octet_length(content))::BIGINT AS size_bytes, $file_date(file_name) AS file_date
    FROM landing_lines GROUP BY file_name, modified_at
)
SELECT source_name, files.*, previous_business_day AS data_as_of_date
FROM files JOIN patterns ON file_name GLOB pattern LEFT JOIN all_days ON day = file_date
