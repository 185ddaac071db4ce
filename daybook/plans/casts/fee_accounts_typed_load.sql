SELECT file_name, modified_at, first_line, data_as_of_date, f['account_number'] AS account_number,
       f['fee_account_number'] AS fee_account_number, $int(f['group_id']) AS group_id,
       $loose(f['date_joined']) AS date_joined, $loose(f['date_left']) AS date_left,
       if($upper(f['is_active']) = 'A', true, nullif($bool(f['is_active']), true)) AS is_active,
       ($upper(f['is_active']) = 'A') IS TRUE AS is_active_or_false
FROM loaded_records WHERE source_name = 'accounts_fee_data'
