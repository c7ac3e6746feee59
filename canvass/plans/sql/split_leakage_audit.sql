SELECT fold, profile_group,
    count(DISTINCT customer_id) FILTER (split_role = 'outer_test') AS test_customers,
    count(DISTINCT customer_id) FILTER (split_role = 'policy_validation') AS validation_customers,
    count(*) OVER (PARTITION BY profile_group) - 1 AS other_test_folds
FROM fold_scores JOIN clean_customers USING (customer_id)
GROUP BY fold, profile_group
HAVING test_customers > 0
QUALIFY validation_customers > 0 OR other_test_folds > 0
