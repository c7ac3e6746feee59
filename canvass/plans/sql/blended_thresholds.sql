-- Per fold, model, children group and alpha step: the threshold and whom it selects.
WITH validation AS (
    SELECT * FROM valid_fold_scores WHERE split_role = 'policy_validation'
), sorted AS (
    SELECT fold, model_name, group_name, global_threshold, target_rate, list(score ORDER BY score) AS scores,
        1 + (1 - target_rate) * (count(*) - 1) AS place
    FROM validation JOIN f1_threshold USING (fold, model_name)
    GROUP BY fold, model_name, group_name, global_threshold, target_rate
), steps AS (
    SELECT * EXCLUDE (scores, place), unnest(range(21))::INT AS step,
        CASE target_rate WHEN 0 THEN global_threshold WHEN 1 THEN 0 ELSE scores[floor(place)::BIGINT]
            + (place - floor(place)) * (scores[ceil(place)::BIGINT] - scores[floor(place)::BIGINT])
        END AS quantile_threshold
    FROM sorted
), blends AS (
    SELECT *, step / 20 AS alpha,
        if(target_rate = 0, global_threshold, (1 - alpha) * global_threshold + alpha * quantile_threshold)
            AS threshold
    FROM steps
)
SELECT blends.*, count(*) AS validation_rows, sum(response) AS positives,
    count(*) FILTER (target_rate > 0 AND score >= threshold - 1e-12) AS selected,
    count(*) FILTER (target_rate > 0 AND score >= threshold - 1e-12 AND response = 1) AS tp
FROM blends JOIN validation USING (fold, model_name, group_name)
GROUP BY ALL
