WITH candidates AS (
    SELECT fold, model_name, count(*) OVER whole AS n, sum(response) OVER whole AS positives,
        score AS global_threshold, count(*) OVER above AS selected_n, sum(response) OVER above AS tp
    FROM valid_fold_scores
    WHERE split_role = 'policy_validation'
    WINDOW whole AS (PARTITION BY fold, model_name), above AS (PARTITION BY fold, model_name ORDER BY score DESC)
)
SELECT fold, model_name, n, positives::BIGINT AS positives, global_threshold,
    coalesce(2 * tp / nullif(positives + selected_n, 0), 0) AS f1, selected_n, selected_n / n AS target_rate
FROM (
    SELECT * FROM candidates
    UNION SELECT fold, model_name, n, positives, '1.0000000000000002'::DOUBLE, 0, 0 FROM candidates
)
QUALIFY row_number() OVER (PARTITION BY fold, model_name ORDER BY f1 DESC, global_threshold DESC) = 1
