SELECT * EXCLUDE (campaign_id, policy) FROM decision_metrics WHERE fold IS NOT NULL
