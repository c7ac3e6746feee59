SELECT decision_id, campaign_id, customer_id, score,
    row_number() OVER (PARTITION BY campaign_id ORDER BY score DESC, decision_id) AS budget_rank
FROM (SELECT DISTINCT * FROM contact_log WHERE score BETWEEN 0 AND 1)
QUALIFY budget_rank <= (count(*) OVER (PARTITION BY campaign_id) + 4) // 5
