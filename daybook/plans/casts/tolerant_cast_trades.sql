SELECT DISTINCT __source_file, __ingested_at, __line_number, trade_number, account_number,
       $num(fill_quantity_1) AS fill_quantity_1, $num(fill_quantity_2) AS fill_quantity_2,
       $num(fill_quantity_3) AS fill_quantity_3, $num(fill_quantity_4) AS fill_quantity_4,
       $num(fill_quantity_5) AS fill_quantity_5, $num(fill_price_1) AS fill_price_1, $num(fill_price_2) AS fill_price_2,
       $num(fill_price_3) AS fill_price_3, $num(fill_price_4) AS fill_price_4, $num(fill_price_5) AS fill_price_5,
       $minus(gross_amount) AS gross_amount, $minus(commission) AS commission, $unsigned(net_amount) AS net_amount,
       $int(cancel_number) AS cancel_number, $bool(principal_trade) AS principal_trade, $bool(cancelled) AS cancelled,
       $bool(cancel) AS cancel
FROM bronze_trades
