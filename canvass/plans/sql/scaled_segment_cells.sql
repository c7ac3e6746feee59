-- The same after filling, taking logarithms and standardising.
WITH logged AS (
    SELECT customer_id, feature,
        CASE WHEN feature IN ('income', 'tenure_days', 'total_spend', 'total_purchases', 'num_deals_purchases',
            'num_web_visits_month') THEN ln(1 + coalesce(x, fill)) ELSE coalesce(x, fill) END AS x
    FROM segment_cells
        JOIN (SELECT feature, coalesce(median(x), 0) AS fill FROM segment_cells GROUP BY ALL) USING (feature)
)
SELECT customer_id, feature,
    if(min(x) OVER own = max(x) OVER own, 0, (x - avg(x) OVER own) / stddev_pop(x) OVER own) AS z
FROM logged
WINDOW own AS (PARTITION BY feature)
