SELECT customer_id, request_id, requested_at::DATE AS requested_on, score, contact
FROM bundle_decisions
WHERE source = 'request' AND bundle_name = 'linear' AND status = 'scored' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
