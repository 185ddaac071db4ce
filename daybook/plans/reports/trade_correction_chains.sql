WITH RECURSIVE trades AS MATERIALIZED (
    SELECT {number: trade_number, day: process_date} AS trade,
           if(cancel_number IS NULL OR cancel_date IS NULL, NULL, {number: cancel_number, day: cancel_date}) AS link
    FROM detailed_trades WHERE trade_number IS NOT NULL
), walks AS (
    SELECT trade, [trade] AS path FROM trades WHERE link IS NOT NULL
    UNION ALL
    SELECT w.trade, list_append(path, link)
    FROM walks w JOIN trades t ON t.trade = path[-1] WHERE NOT list_contains(path, link)
)
SELECT w.trade.number AS trade_number, w.trade.day AS process_date,
       if(link IS NULL, path[-1].number, NULL) AS origin_trade_number,
       if(link IS NULL, path[-1].day, NULL) AS origin_process_date, if(link IS NULL, len(path) - 1, NULL)::INT AS depth,
       CASE WHEN t.trade IS NULL THEN 'BROKEN' WHEN link IS NULL THEN 'COMPLETE' ELSE 'CYCLE' END AS outcome
FROM (SELECT trade, arg_max(path, len(path)) AS path FROM walks GROUP BY trade) w
LEFT JOIN trades t ON t.trade = path[-1]
