SELECT profile_group, count(*) AS customers, count(*) FILTER (response = 1) AS responders,
    count(DISTINCT response) = 2 AS conflicting, max(customer_id) AS last_customer_id
FROM clean_customers
GROUP BY profile_group
HAVING count(*) > 1
