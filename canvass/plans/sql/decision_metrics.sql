-- The same metrics for three kinds of decision sets: by campaign, by fold and model, and by model and policy.
WITH decided AS (
    SELECT * FROM frozen_policy_decisions WHERE policy_pred IS NOT NULL
), sets AS (
    SELECT campaign_id, score, response, contacted AS decision
    FROM (SELECT DISTINCT * FROM contact_log)
    WHERE score BETWEEN 0 AND 1 AND contacted IN (0, 1) AND response IN (0, 1)
    UNION ALL BY NAME
    SELECT fold, model_name, score, response, policy_pred AS decision FROM decided
    UNION ALL BY NAME
    SELECT model_name, score, response, unnest(['adjusted', 'global_f1', 'top20', 'everyone', 'nobody']) AS policy,
        unnest([policy_pred, global_pred, top20_pred, 1, 0]) AS decision
    FROM decided
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank, avg(response) OVER falling AS hit_rate
    FROM sets
    WINDOW rising AS (PARTITION BY campaign_id, fold, model_name, policy ORDER BY score),
        falling AS (PARTITION BY campaign_id, fold, model_name, policy ORDER BY score DESC)
)
SELECT campaign_id, fold, model_name, policy, count(*) AS n,
    count(*) FILTER (decision = 1 AND response = 1) AS tp, count(*) FILTER (decision = 1 AND response = 0) AS fp,
    count(*) FILTER (decision = 0 AND response = 0) AS tn, count(*) FILTER (decision = 0 AND response = 1) AS fn,
    (tp + tn) / n AS accuracy, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, tn / nullif(tn + fp, 0) AS specificity,
    fp / nullif(tn + fp, 0) AS false_positive_rate, (tp + fp) / n AS contact_fraction, (tp + fn) / n AS prevalence,
    (avg(midrank) FILTER (response = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
    if(tn + fp > 0, avg(hit_rate) FILTER (response = 1), NULL) AS average_precision,
    3 * (tp + fp) AS spend, 11 * tp - spend AS profit, profit / nullif(spend, 0) AS roi
FROM ranked
GROUP BY campaign_id, fold, model_name, policy
