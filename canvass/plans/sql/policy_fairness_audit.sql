SELECT * EXCLUDE (campaign_id, fold, bundle_name, customers, contacts) FROM audited_gaps WHERE policy IS NOT NULL
