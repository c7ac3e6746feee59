WITH weeks AS (
    SELECT campaign_id, date_trunc('week', decided_at)::DATE AS week_start,
        count(*) FILTER (children_at_home = 'Children at home') AS children_n,
        count(*) FILTER (children_at_home = 'Children at home' AND contacted = 1) AS children_contacts,
        count(*) FILTER (children_at_home = 'No children at home') AS no_children_n,
        count(*) FILTER (children_at_home = 'No children at home' AND contacted = 1) AS no_children_contacts
    FROM (SELECT DISTINCT * FROM contact_log) JOIN audit_groups USING (customer_id)
    WHERE contacted IN (0, 1) AND children_at_home <> 'Unknown'
    GROUP BY ALL
)
SELECT *,
    CASE WHEN children_n > 0 AND no_children_n > 0 AND children_contacts + no_children_contacts > 0
        THEN least(children_contacts / children_n, no_children_contacts / no_children_n)
            / greatest(children_contacts / children_n, no_children_contacts / no_children_n)
    END AS selection_rate_ratio,
    (selection_rate_ratio + 1e-12 < 0.8) IS TRUE AS alert
FROM weeks
