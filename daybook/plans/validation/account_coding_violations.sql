SELECT * FROM client_data_quality_validations WHERE entity_type = 'account' AND rule_id NOT LIKE 'SUFFIX%'
