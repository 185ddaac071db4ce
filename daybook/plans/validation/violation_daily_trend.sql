WITH days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT __data_as_of_date AS day FROM accounts_snapshot)
), found AS (
    SELECT DISTINCT day, next_day, rule_group, rule_id, [entity_id] AS entity FROM daily_violations JOIN days
    USING (day)
)
SELECT as_of_date, rule_group, rule_id, count(is_open) AS open_findings, count(*) - count(was_open) AS new_findings,
       count(*) - count(is_open) AS resolved_findings
FROM (SELECT day AS as_of_date, rule_group, rule_id, entity::TEXT AS entity, true AS is_open FROM found)
FULL JOIN (SELECT next_day AS as_of_date, rule_group, rule_id, entity::TEXT AS entity, true AS was_open FROM found)
     USING (as_of_date, rule_group, rule_id, entity)
WHERE as_of_date IS NOT NULL GROUP BY ALL
