SELECT * EXCLUDE (fold, model_name, policy) FROM decision_metrics WHERE campaign_id IS NOT NULL
