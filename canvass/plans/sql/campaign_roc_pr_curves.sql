SELECT DISTINCT campaign_id, score AS threshold,
    (sum(response) OVER above)::BIGINT AS tp, (sum(1 - response) OVER above)::BIGINT AS fp,
    tp / nullif(sum(response) OVER whole, 0) AS tpr, fp / nullif(sum(1 - response) OVER whole, 0) AS fpr,
    tp / (tp + fp) AS "precision"
FROM (SELECT DISTINCT * FROM contact_log WHERE score BETWEEN 0 AND 1 AND response IN (0, 1))
WINDOW whole AS (PARTITION BY campaign_id), above AS (PARTITION BY campaign_id ORDER BY score DESC)
