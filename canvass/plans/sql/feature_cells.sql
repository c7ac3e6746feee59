-- One row per eligible customer and model feature, with the customer's response and home fold.
SELECT customer_id, response, ((profile_group % 5 + 5) % 5 + 1)::INT AS home_fold, feature, x
FROM record_cells JOIN clean_customers ON customer_id = record_id
WHERE source = 'snapshot'
