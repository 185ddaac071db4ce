SELECT $acct(account_number) AS account_number, $int(client_code) AS client_code, ia_code, short_name,
       $status(status) AS status, $int_code(account_type) AS account_type_code,
       MAP {0: 'Cash', 1: 'COD', 2: 'Margin-Long', 3: 'Margin-Short', 4: 'Client-Name', 9: 'Prospect'}
           [account_type_code::INT] AS account_type,
       $code(sub_type) AS sub_type_code, coalesce($label(sub_type), 'Cash') AS sub_type, portfolio_type_code,
       coalesce(MAP {'M': 'Managed', 'S': 'SMA', 'F': 'Fee-Based', 'O': 'Other'}[portfolio_type_code], 'Commission')
           AS portfolio_type,
       $bool(minimum_commission_check) AS minimum_commission_check, commission_type_code, credit_interest_code,
       debit_interest_code, $bool(is_discretionary) AS is_discretionary,
       coalesce($int(option_approval_level_code), 0) AS option_approval_level_code,
       $int(consolidation_level) AS consolidation_level, $bool(is_allowed_to_trade) AS is_allowed_to_trade, class_code,
       $code(residence_code) AS residence_code, $label(residence_code) AS residence, $cur(currency) AS currency,
       $credit(settlement_date_cash_balance) AS settlement_date_cash_balance,
       $credit(trade_date_cash_balance) AS trade_date_cash_balance, $debit(market_value_amount) AS market_value_amount,
       $lead(equity_amount) AS equity_amount, $debit(loan_value_amount) AS loan_value_amount,
       $debit(buying_power_amount) AS buying_power_amount, $past_mdy(opened_date) AS opened_date,
       $past_mdy(closed_date) AS closed_date, $past_mdyyyy(inception_date_override) AS inception_date_override,
       $past_mdy(crm2_inception_date) AS crm2_inception_date, $past_mdy(last_activity_date) AS last_activity_date,
       $past_mdy(last_interest_date) AS last_interest_date, $past_mdy(last_roi_date) AS last_roi_date,
       $past_mdy(last_statement_date) AS last_statement_date, $past_mdy(last_seg_date) AS last_seg_date,
       $past_mdy(last_trade_date) AS last_trade_date, use_spouses_birthdate, $bool(open_items) AS open_items,
       closed_reason, $bool(check_credit) AS check_credit, __ingested_at, __data_as_of_date, __source_file,
       __line_number
FROM readable_rows WHERE table_name = 'bronze_accounts'
