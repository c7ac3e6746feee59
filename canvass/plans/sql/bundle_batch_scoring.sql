SELECT request_id, bundle_name, customer_id, status, score, contact FROM bundle_decisions WHERE source = 'request'
