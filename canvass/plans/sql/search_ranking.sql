WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM (SELECT DISTINCT * FROM tuning_scores WHERE score BETWEEN 0 AND 1 AND response IN (0, 1))
    WINDOW rising AS (PARTITION BY model_name, setting, inner_fold ORDER BY score)
), aucs AS (
    SELECT model_name, setting,
        (avg(midrank) FILTER (response = 1) - (sum(response) + 1) / 2) / nullif(sum(1 - response), 0) AS auc
    FROM ranked
    GROUP BY model_name, setting, inner_fold
), settings AS (
    SELECT model_name, setting, count(auc) AS scored_folds,
        if(count(auc) = folds, avg(auc), NULL) AS mean_auc, if(count(auc) = folds, stddev_pop(auc), NULL) AS sd_auc
    FROM (SELECT DISTINCT model_name, setting, count(DISTINCT inner_fold) OVER () AS folds FROM tuning_scores)
        LEFT JOIN aucs USING (model_name, setting)
    GROUP BY model_name, setting, folds
), judged AS (
    SELECT *, mean_auc IS NOT NULL AND row_number() OVER (
        PARTITION BY model_name ORDER BY round(mean_auc, 12) DESC NULLS LAST, setting
    ) = 1 AS is_best
    FROM settings
)
SELECT *,
    if(is_best, row_number() OVER (PARTITION BY is_best ORDER BY round(mean_auc, 12) DESC, model_name), NULL)::INT
        AS model_rank
FROM judged
