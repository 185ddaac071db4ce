-- The unreadable values in columns that a snapshot returns.
SELECT * FROM strict_cast_rejects
WHERE CASE table_name WHEN 'bronze_positions' THEN column_name = 'cost' OR column_name LIKE '%quantity'
                      WHEN 'bronze_trades' THEN column_name IN ('trade_number', 'process_date', 'quantity')
                      ELSE true END
