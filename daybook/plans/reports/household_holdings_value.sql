WITH valued AS (
    SELECT __data_as_of_date AS as_of_date, household_id, currency_code AS currency, account_number,
           round(current_quantity::DECIMAL(38, 3) * last_trade_price * price_factor, 3) AS worth
    FROM positions_snapshot
    LEFT JOIN securities_snapshot USING (cusip, __data_as_of_date)
    LEFT JOIN accounts_snapshot USING (account_number, __data_as_of_date)
    LEFT JOIN clients_snapshot USING (client_code, __data_as_of_date)
)
SELECT as_of_date, household_id, currency, count(*) AS position_count, count(DISTINCT account_number) AS account_count,
       count(*) - count(worth) AS unpriced_count, coalesce(sum(worth), 0)::DECIMAL(38, 3) AS market_value
FROM valued GROUP BY ALL
