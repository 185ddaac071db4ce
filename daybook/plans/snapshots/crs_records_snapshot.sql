WITH typed AS (
    SELECT *, $int(f['client_code']) AS client_code, $int(f['sequence_number']) AS sequence_number,
           $int(f['associated_party_sequence_number']) AS party
    FROM loaded_records WHERE source_name = 'crs_records' AND data_as_of_date BETWEEN '2026-02-17' AND '2026-03-08'
)
SELECT client_code, party AS associated_party_sequence_number, sequence_number,
       f['certification_status'] AS certification_status, f['citizenship'] AS citizenship,
       f['tax_jurisdiction'] AS tax_jurisdiction, f['foreign_taxpayer_id'] AS foreign_taxpayer_id,
       data_as_of_date AS __data_as_of_date
FROM typed
WHERE (client_code IS NULL) = (f['client_code'] IS NULL) AND (sequence_number IS NULL) = (f['sequence_number'] IS NULL)
  AND (party IS NULL) = (f['associated_party_sequence_number'] IS NULL)
QUALIFY $last_delivered(client_code, party, sequence_number, data_as_of_date)
