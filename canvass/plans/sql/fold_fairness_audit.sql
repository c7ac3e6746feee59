SELECT * EXCLUDE (campaign_id, policy, bundle_name) FROM audited_groups WHERE fold IS NOT NULL
