WITH requested AS (
    SELECT date_trunc('month', requested_at)::DATE AS month_start, feature, x
    FROM record_cells JOIN screened_records USING (source, record_id)
    WHERE source = 'request' AND feature IN ('income', 'age', 'recency', 'tenure_days', 'total_spend',
        'total_purchases', 'spend_per_recorded_purchase', 'num_web_visits_month')
), sides AS (
    SELECT *, true AS is_new FROM requested
    UNION ALL
    SELECT month_start, feature, x, false
    FROM (SELECT DISTINCT month_start, feature FROM requested) JOIN feature_cells USING (feature)
), shares AS (
    SELECT *,
        count(x) FILTER (is_new) OVER below / nullif(count(x) FILTER (is_new) OVER whole, 0)
            - count(x) FILTER (NOT is_new) OVER below / nullif(count(x) FILTER (NOT is_new) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY month_start, feature), below AS (PARTITION BY month_start, feature ORDER BY x)
)
SELECT month_start, feature, count(x) FILTER (NOT is_new) AS baseline_n, count(x) FILTER (is_new) AS current_n,
    avg(x) FILTER (NOT is_new) AS baseline_mean, avg(x) FILTER (is_new) AS current_mean,
    avg((x IS NULL)::INT) FILTER (is_new) AS current_missing_share, max(abs(gap)) AS ks_distance
FROM shares
GROUP BY month_start, feature
