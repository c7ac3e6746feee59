SELECT * EXCLUDE (campaign_id, launch_date) FROM behaviour_at_cutoffs WHERE campaign_id IS NULL
