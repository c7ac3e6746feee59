-- Behaviour as known on each snapshot customer's cut-off (null campaign) and at each decided launch.
WITH cutoffs AS (
    SELECT NULL::BIGINT AS campaign_id, customer_id, DATE '2014-06-30' AS cutoff FROM campaign_customers
    UNION SELECT campaign_id, customer_id, launch_date FROM contact_log JOIN campaigns USING (campaign_id)
), known AS (
    SELECT c.*, a.* EXCLUDE (customer_id), occurred_at >= cutoff - 730 AS recent,
        activity = 'purchase' AND occurred_at >= cutoff - 730 AS bought
    FROM cutoffs c LEFT JOIN (SELECT DISTINCT * FROM customer_activity) a
        ON a.customer_id = c.customer_id AND occurred_at < cutoff AND recorded_on < cutoff
)
SELECT campaign_id, customer_id, cutoff AS launch_date,
    (cutoff - (max(occurred_at) FILTER (activity = 'purchase'))::DATE)::INT AS recency,
    coalesce(sum(amount) FILTER (bought AND product_family = 'wines'), 0)::BIGINT AS mnt_wines,
    coalesce(sum(amount) FILTER (bought AND product_family = 'fruits'), 0)::BIGINT AS mnt_fruits,
    coalesce(sum(amount) FILTER (bought AND product_family = 'meat_products'), 0)::BIGINT AS mnt_meat_products,
    coalesce(sum(amount) FILTER (bought AND product_family = 'fish_products'), 0)::BIGINT AS mnt_fish_products,
    coalesce(sum(amount) FILTER (bought AND product_family = 'sweet_products'), 0)::BIGINT AS mnt_sweet_products,
    coalesce(sum(amount) FILTER (bought AND product_family = 'gold_prods'), 0)::BIGINT AS mnt_gold_prods,
    count(*) FILTER (bought AND on_deal) AS num_deals_purchases,
    count(*) FILTER (bought AND channel = 'web') AS num_web_purchases,
    count(*) FILTER (bought AND channel = 'catalog') AS num_catalog_purchases,
    count(*) FILTER (bought AND channel = 'store') AS num_store_purchases,
    count(*) FILTER (activity = 'visit' AND occurred_at >= cutoff - 30) AS num_web_visits_month,
    (count(*) FILTER (activity = 'complaint' AND recent) > 0)::INT AS complain
FROM known
GROUP BY campaign_id, customer_id, cutoff
