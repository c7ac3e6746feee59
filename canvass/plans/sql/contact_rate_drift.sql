WITH baseline AS (
    SELECT bundle_name, group_name, avg(contact) AS rate FROM bundle_decisions WHERE source = 'snapshot' GROUP BY ALL
)
SELECT bundle_name, date_trunc('month', requested_at)::DATE AS month_start, group_name, count(*) AS requests,
    avg(score) AS mean_score, avg(contact) AS contact_rate, max(rate) AS baseline_contact_rate,
    avg(contact) / nullif(max(rate), 0) AS rate_ratio
FROM bundle_decisions LEFT JOIN baseline USING (bundle_name, group_name)
WHERE source = 'request' AND status = 'scored'
GROUP BY ALL
