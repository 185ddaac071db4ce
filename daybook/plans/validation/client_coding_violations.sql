SELECT * FROM client_data_quality_validations WHERE entity_type = 'client'
