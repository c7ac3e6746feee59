SELECT * EXCLUDE (campaign_id, fold, model_name, policy) FROM audited_gaps WHERE bundle_name IS NOT NULL
