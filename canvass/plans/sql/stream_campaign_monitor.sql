SELECT campaign_id, decided_at::DATE AS decision_day, count(*) AS decisions,
    count(*) FILTER (contacted = 1) AS contacts, count(*) FILTER (response IN (0, 1)) AS outcomes,
    count(*) FILTER (response = 1) AS responders,
    count(*) FILTER (contacted = 1 AND response = 1) AS contacted_responders,
    responders / nullif(outcomes, 0) AS response_rate,
    count(*) FILTER ((score BETWEEN 0 AND 1) IS NOT TRUE) AS bad_scores,
    avg(score) FILTER (score BETWEEN 0 AND 1) AS mean_score
FROM (SELECT DISTINCT * FROM contact_log)
GROUP BY campaign_id, decision_day
