SELECT client_code, __data_as_of_date AS as_of_date, is_entity, is_professional, account_count, party_count,
       address_count
FROM daily_clients_in_scope WHERE __data_as_of_date = (SELECT max(__data_as_of_date) FROM accounts_snapshot)
