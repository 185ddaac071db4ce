WITH notations(source, notation, names) AS (VALUES
    ('clients', 'int', 'client_code household_id'), ('clients', 'recipient', 'recipient_type_code'),
    ('clients', 'nrt', 'nrt_code'), ('clients', 'employee', 'employee_code'), ('clients', 'status', 'status_code'),
    ('clients', 'bool', 'is_us_person consolidate is_dormant'), ('clients', 'mdy', 'open_date close_date'),
    ('clients', 'mdyyyy', 'birth_date deceased_date spouse_birth_date'),
    ('accounts', 'int', 'client_code option_approval_level_code consolidation_level'), ('accounts', 'status', 'status'),
    ('accounts', 'cur', 'currency'), ('accounts', 'portfolio', 'portfolio_type_code'),
    ('accounts', 'pair', 'sub_type residence_code'), ('accounts', 'account_type', 'account_type'),
    ('accounts', 'bool', 'minimum_commission_check is_discretionary is_allowed_to_trade open_items check_credit'),
    ('accounts', 'credit', 'settlement_date_cash_balance trade_date_cash_balance'),
    ('accounts', 'credit', 'market_value_amount loan_value_amount buying_power_amount'),
    ('accounts', 'lead', 'equity_amount'), ('accounts', 'mdyyyy', 'inception_date_override'),
    ('accounts', 'mdy', 'opened_date closed_date crm2_inception_date last_activity_date last_interest_date'),
    ('accounts', 'mdy', 'last_roi_date last_statement_date last_seg_date last_trade_date'),
    ('addresses', 'int', 'client_code sequence_number'), ('addresses', 'bool', 'is_structured is_civic'),
    ('associated_parties', 'int', 'client_code sequence_number address_number'),
    ('associated_parties', 'num', 'uci_percentage'), ('associated_parties', 'mdyyyy', 'birth_date'),
    ('associated_parties', 'bool', 'w9_on_file'), ('associated_parties', 'mdy', 'w9_date_received'),
    ('associated_parties', 'status', 'record_status'),
    ('kyc_information', 'int', 'client_code'), ('kyc_information', 'mdy', 'date_met'),
    ('kyc_information', 'num', 'income net_worth fixed_assets'),
    ('restrictions', 'int', 'client_code restriction_code'), ('restrictions', 'mdy', 'last_date'),
    ('restrictions', 'effect', 'buy_effect_code sell_effect_code credit_effect_code debit_effect_code'),
    ('restrictions', 'effect', 'switch_effect_code transfer_in_effect_code transfer_out_effect_code'),
    ('securities', 'cur', 'currency'), ('securities', 'mdyyyy', 'expiry_date'),
    ('securities', 'bool', 'is_able_to_trade is_us_eci is_cds_eligible is_convertible has_manual_price'),
    ('securities', 'bool', 'has_reduced_margin trades_options'),
    ('securities', 'num', 'strike_price price_factor ask_price bid_price last_trade_price'),
    ('securities', 'num', 'loan_value_long_1 loan_value_long_2 loan_value_long_3'),
    ('securities', 'num', 'loan_value_short_1 loan_value_short_2 loan_value_short_3'),
    ('positions', 'cur', 'currency'), ('positions', 'credit', 'cost'), ('positions', 'mdy', 'cost_status_asof_date'),
    ('positions', 'bool', 'memo_only'), ('positions', 'minus', 'current_quantity safekeeping_quantity memo_quantity'),
    ('positions', 'minus', 'segregated_quantity pending_quantity client_name_quantity market_value_amount'),
    ('trades', 'int', 'trade_number cancel_number'), ('trades', 'cur', 'currency'),
    ('trades', 'mdy', 'process_date trade_date settlement_date cancel_date'),
    ('trades', 'bool', 'principal_trade cancelled cancel'), ('trades', 'credit', 'net_amount'),
    ('trades', 'minus', 'gross_amount commission'),
    ('trades', 'num', 'quantity fill_quantity_1 fill_quantity_2 fill_quantity_3 fill_quantity_4 fill_quantity_5'),
    ('trades', 'num', 'fill_price_1 fill_price_2 fill_price_3 fill_price_4 fill_price_5'),
    ('transactions', 'int', 'sequencer time_sequencer'), ('transactions', 'pair', 'transaction_code'),
    ('transactions', 'mdy', 'process_date settlement_date trade_date'), ('transactions', 'cur', 'currency'),
    ('transactions', 'credit', 'cash_amount'), ('transactions', 'minus', 'quantity'),
    ('transactions', 'num', 'cost exchange_rate'), ('transactions', 'bool', 'transaction_cancelled')
), columns AS (
    SELECT 'bronze_' || source AS table_name, notation, unnest(string_split(names, ' ')) AS column_name FROM notations
), cells AS (
    UNPIVOT (SELECT * EXCLUDE (__data_as_of_date) FROM extract_rows)
    ON COLUMNS(* EXCLUDE (table_name, __source_file, __ingested_at, __line_number)) INTO NAME column_name VALUE v
)
SELECT DISTINCT table_name, __source_file, __ingested_at, __line_number, column_name, v AS raw_value
FROM cells JOIN columns USING (table_name, column_name)
WHERE CASE notation
    WHEN 'int' THEN $int(v) IS NOT NULL WHEN 'num' THEN $num(v) IS NOT NULL
    WHEN 'credit' THEN $credit(v) IS NOT NULL WHEN 'lead' THEN $lead(v) IS NOT NULL
    WHEN 'minus' THEN $minus(v) IS NOT NULL WHEN 'bool' THEN $bool(v) IS NOT NULL
    WHEN 'mdy' THEN $mdy(v) IS NOT NULL WHEN 'mdyyyy' THEN $mdyyyy(v) IS NOT NULL
    WHEN 'cur' THEN $cur(v) IS NOT NULL WHEN 'status' THEN $status(v) IS NOT NULL
    WHEN 'pair' THEN contains(v, '-') WHEN 'account_type' THEN contains(v, '-') AND $int_code(v) IN (0, 1, 2, 3, 4, 9)
    WHEN 'recipient' THEN $int(v) BETWEEN 0 AND 6 WHEN 'nrt' THEN $int(v) BETWEEN 0 AND 4
    WHEN 'employee' THEN v IN ('N', 'Y', 'P') WHEN 'portfolio' THEN v IN ('M', 'S', 'F', 'O')
    WHEN 'effect' THEN v IN ('W', 'E')
END IS NOT TRUE
