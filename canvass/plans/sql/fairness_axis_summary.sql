SELECT * EXCLUDE (fold, model_name, policy, bundle_name, customers, contacts)
FROM audited_gaps
WHERE campaign_id IS NOT NULL
