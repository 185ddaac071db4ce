SELECT * EXCLUDE (day, gaps),
       if(rule_id = 'CAN_US_001', 'Canadian and US addresses should be structured, but address is freeform.',
          'Canadian and US addresses should have a ' || array_to_string(gaps, ' and ') || ' specified.') AS message
FROM daily_violations WHERE entity_type = 'address' AND day = (SELECT max(__data_as_of_date) FROM accounts_snapshot)
