SELECT __data_as_of_date AS as_of_date, security_class_code,
       coalesce(['negative', 'zero', 'positive'][sign(current_quantity) + 2], 'missing') AS quantity_sign,
       coalesce(['negative', 'zero', 'positive'][sign(cost) + 2], 'missing') AS cost_sign,
       count(*) AS position_count, coalesce(sum(cost), 0)::DECIMAL(28, 3) AS total_cost,
       bool_or(sign(current_quantity) * sign(cost) = 1) IS TRUE AS is_doubtful
FROM positions_snapshot LEFT JOIN securities_snapshot USING (cusip, __data_as_of_date) GROUP BY ALL
