WITH accounts AS (
    SELECT * FROM accounts_snapshot QUALIFY __data_as_of_date = max(__data_as_of_date) OVER ()
), listed AS (
    SELECT *, $int(f['group_id']) AS group_id, $acct(f['account_number']) AS member
    FROM loaded_records WHERE data_as_of_date IN (SELECT __data_as_of_date FROM accounts)
), billing_groups AS (
    SELECT group_id, f['group_name'] AS group_name, $num(f['rate']) AS rate, $num(f['minimum_fee']) AS minimum_fee
    FROM listed WHERE source_name = 'fee_groups' AND group_id IS NOT NULL QUALIFY $last_delivered(group_id)
), members AS (
    SELECT group_id, member FROM listed WHERE source_name = 'accounts_fee_data' AND member IS NOT NULL
    QUALIFY $last_delivered(member) AND $upper(f['is_active']) = 'A'
)
SELECT g.*, count(member) AS active_members, count(member) - count(account_number) AS unknown_accounts,
       coalesce(sum(market_value_amount) FILTER (currency = 'CAD'), 0)::DECIMAL(28, 3) AS cad_market_value,
       coalesce(sum(market_value_amount) FILTER (currency = 'USD'), 0)::DECIMAL(28, 3) AS usd_market_value
FROM billing_groups g LEFT JOIN members USING (group_id) LEFT JOIN accounts ON account_number = member GROUP BY ALL
