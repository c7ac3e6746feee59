SELECT campaign_id, coalesce(segment, -1) AS segment, count(*) AS decisions,
    count(DISTINCT customer_id) AS customers, avg(contacted) AS contact_rate, avg(response) AS response_rate,
    sum(contacted * (11 * response - 3))::BIGINT AS profit,
    sum(contacted) / nullif(sum(sum(contacted)) OVER (PARTITION BY campaign_id), 0) AS contact_share
FROM (SELECT DISTINCT * FROM contact_log WHERE contacted IN (0, 1) AND response IN (0, 1))
    LEFT JOIN (SELECT * FROM segment_assignment WHERE segmenter_name = 'autumn_three') USING (customer_id)
GROUP BY campaign_id, segment
