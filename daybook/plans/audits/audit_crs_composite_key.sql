SELECT 'clients_snapshot' AS parent_model, client_code, associated_party_sequence_number, sequence_number,
       __data_as_of_date
FROM crs_records_snapshot ANTI JOIN clients_snapshot USING (client_code, __data_as_of_date)
WHERE client_code IS NOT NULL
UNION ALL
SELECT 'associated_parties_snapshot', r.client_code, associated_party_sequence_number, r.sequence_number,
       r.__data_as_of_date
FROM crs_records_snapshot r
ANTI JOIN associated_parties_snapshot p
  ON p.client_code = r.client_code AND p.sequence_number = associated_party_sequence_number
 AND p.__data_as_of_date = r.__data_as_of_date
WHERE r.client_code IS NOT NULL AND associated_party_sequence_number IS NOT NULL
