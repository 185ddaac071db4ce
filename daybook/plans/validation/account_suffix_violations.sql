SELECT * FROM client_data_quality_validations WHERE rule_id LIKE 'SUFFIX%'
