SELECT * EXCLUDE (action, reference_number, cancel_number, cancel_date) FROM detailed_trades
