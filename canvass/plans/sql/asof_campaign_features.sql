SELECT b.*,
    (
        SELECT count(DISTINCT l.campaign_id)
        FROM contact_log l JOIN campaigns c ON c.campaign_id = l.campaign_id
        WHERE l.customer_id = b.customer_id AND l.campaign_id <> b.campaign_id
            AND l.response = 1 AND c.end_date < b.launch_date
    ) AS prev_accepted,
    (
        SELECT max(l.response) FROM contact_log l
        WHERE l.customer_id = b.customer_id AND l.campaign_id = b.campaign_id AND l.response IN (0, 1)
    ) AS response
FROM behaviour_at_cutoffs b
WHERE campaign_id IS NOT NULL
