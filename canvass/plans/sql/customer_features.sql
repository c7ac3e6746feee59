SELECT record_id AS customer_id, * EXCLUDE (source, record_id) FROM record_features WHERE source = 'snapshot'
