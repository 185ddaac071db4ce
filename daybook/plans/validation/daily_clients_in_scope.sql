SELECT c.*, NOT recipient_type_code BETWEEN 1 AND 2 AS is_entity, employee_code <> 'N' AS is_professional,
       account_count,
       coalesce(party_count, 0) AS party_count, coalesce(address_count, 0) AS address_count
FROM clients_snapshot c
JOIN (SELECT client_code, __data_as_of_date, count(*) AS account_count FROM daily_accounts_in_scope GROUP BY ALL)
     USING (client_code, __data_as_of_date)
LEFT JOIN (SELECT client_code, __data_as_of_date, count(*) AS party_count FROM associated_parties_snapshot
           WHERE status = 'ACTIVE' GROUP BY ALL) USING (client_code, __data_as_of_date)
LEFT JOIN (SELECT client_code, __data_as_of_date, count(*) AS address_count FROM addresses_snapshot GROUP BY ALL)
     USING (client_code, __data_as_of_date)
