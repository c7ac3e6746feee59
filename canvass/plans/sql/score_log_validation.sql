WITH logged AS (
    SELECT *, count(*) AS copies FROM fold_scores GROUP BY ALL
), flagged AS (
    SELECT *, split_role = 'outer_test' AND EXISTS (
        SELECT 1 FROM logged other
        WHERE other.customer_id = logged.customer_id AND other.model_name = logged.model_name
            AND other.fold <> logged.fold AND other.split_role = 'outer_test'
    ) AS again,
    count(DISTINCT customer_id) OVER (PARTITION BY fold) AS in_fold
    FROM logged
)
SELECT fold, model_name, count(*) AS distinct_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER ((score BETWEEN 0 AND 1) IS NOT TRUE) AS bad_scores,
    count(*) FILTER ((response IN (0, 1)) IS NOT TRUE) AS bad_labels,
    max(in_fold) - count(DISTINCT customer_id) AS missing_customers,
    count(*) FILTER (again) AS tested_twice,
    repeated_rows + bad_scores + bad_labels + missing_customers + tested_twice = 0 AS passed
FROM flagged
GROUP BY fold, model_name
