-- The ten snapshots as one, each row with the day that its table is partitioned by.
SELECT *, coalesce(process_date, __data_as_of_date) AS day FROM (
    SELECT 'clients_snapshot' AS model, * FROM clients_snapshot
    UNION ALL BY NAME SELECT 'accounts_snapshot' AS model, * FROM accounts_snapshot
    UNION ALL BY NAME SELECT 'addresses_snapshot' AS model, * FROM addresses_snapshot
    UNION ALL BY NAME SELECT 'associated_parties_snapshot' AS model, * FROM associated_parties_snapshot
    UNION ALL BY NAME SELECT 'kyc_information_snapshot' AS model, * FROM kyc_information_snapshot
    UNION ALL BY NAME SELECT 'restrictions_snapshot' AS model, * FROM restrictions_snapshot
    UNION ALL BY NAME SELECT 'securities_snapshot' AS model, * FROM securities_snapshot
    UNION ALL BY NAME SELECT 'positions_snapshot' AS model, * FROM positions_snapshot
    UNION ALL BY NAME SELECT 'trades_snapshot' AS model, * FROM trades_snapshot
    UNION ALL BY NAME SELECT 'transactions_snapshot' AS model, * FROM transactions_snapshot
)
