SELECT DISTINCT model_name, score AS threshold,
    (sum(response) OVER above)::BIGINT AS tp, (sum(1 - response) OVER above)::BIGINT AS fp,
    tp / nullif(sum(response) OVER whole, 0) AS tpr, fp / nullif(sum(1 - response) OVER whole, 0) AS fpr,
    tp / (tp + fp) AS "precision"
FROM valid_fold_scores
WHERE split_role = 'outer_test'
WINDOW whole AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
