WITH steps AS (
    SELECT day AS as_of_date, lag(day) OVER (ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT __data_as_of_date AS day FROM positions_snapshot) QUALIFY previous_date IS NOT NULL
)
SELECT account_number, cusip, as_of_date, previous_date, coalesce(opening, 0) AS previous_quantity,
       coalesce(closing, 0) AS current_quantity, coalesce(change, 0)::DECIMAL(28, 3) AS journal_change,
       (current_quantity - (previous_quantity + journal_change))::DECIMAL(28, 3) AS difference
FROM (SELECT account_number, cusip, steps.*, current_quantity AS opening
      FROM positions_snapshot JOIN steps ON __data_as_of_date = previous_date)
NATURAL FULL JOIN (SELECT account_number, cusip, steps.*, current_quantity AS closing
                   FROM positions_snapshot JOIN steps ON __data_as_of_date = as_of_date)
NATURAL FULL JOIN (SELECT account_number, cusip, steps.*, -sum(quantity) AS change
                   FROM transactions_snapshot JOIN steps ON process_date > previous_date AND process_date <= as_of_date
                   GROUP BY ALL)
WHERE account_number IS NOT NULL AND cusip IS NOT NULL AND abs(difference) > 0.01
