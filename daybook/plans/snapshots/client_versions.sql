SELECT $int(client_code) AS client_code, client_id, status_code, $status(status_code) AS status, ia_code,
       $int(recipient_type_code) AS recipient_type_code,
       ['Other', 'Individual', 'Joint', 'Corporate', 'Association/Trust', 'Government', 'Charity']
           [$int(recipient_type_code) + 1] AS recipient_type,
       first_name, last_name, residence_code, employee_code,
       MAP {'N': 'Non-Professional', 'Y': 'Employee', 'P': 'Non-Employee Professional'}[employee_code]
              AS is_employee,
       monitor_code, citizenship, $bool(is_us_person) AS is_us_person, $past_mdyyyy(birth_date) AS birth_date,
       $past_mdyyyy(deceased_date) AS deceased_date, sin, ssn, corporate_id_type, corporate_id, spouse_name,
       spouse_sin, $past_mdyyyy(spouse_birth_date) AS spouse_birth_date, $int(nrt_code) AS nrt_code,
       ['Resident', 'Non-Resident', 'Non-Resident Exempt', 'Additional', 'Unknown'][$int(nrt_code) + 1] AS nrt,
       $int(household_id) AS household_id, verification_id, $bool(consolidate) AS consolidate, branch_code,
       $past_mdy(open_date) AS open_date, $past_mdy(close_date) AS close_date, $bool(is_dormant) AS is_dormant,
       __ingested_at, __data_as_of_date, __source_file, __line_number
FROM readable_rows WHERE table_name = 'bronze_clients'
