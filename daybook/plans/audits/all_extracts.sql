-- The ten extract tables as one.
SELECT 'bronze_clients' AS table_name, * FROM bronze_clients
UNION ALL BY NAME SELECT 'bronze_accounts' AS table_name, * FROM bronze_accounts
UNION ALL BY NAME SELECT 'bronze_addresses' AS table_name, * FROM bronze_addresses
UNION ALL BY NAME SELECT 'bronze_associated_parties' AS table_name, * FROM bronze_associated_parties
UNION ALL BY NAME SELECT 'bronze_kyc_information' AS table_name, * FROM bronze_kyc_information
UNION ALL BY NAME SELECT 'bronze_restrictions' AS table_name, * FROM bronze_restrictions
UNION ALL BY NAME SELECT 'bronze_securities' AS table_name, * FROM bronze_securities
UNION ALL BY NAME SELECT 'bronze_positions' AS table_name, * FROM bronze_positions
UNION ALL BY NAME SELECT 'bronze_trades' AS table_name, * FROM bronze_trades
UNION ALL BY NAME SELECT 'bronze_transactions' AS table_name, * FROM bronze_transactions
