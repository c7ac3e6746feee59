SELECT * EXCLUDE (fold, model_name, policy, bundle_name) FROM audited_groups WHERE campaign_id IS NOT NULL
