-- For each fold, its fit rows' features after filling and capping.
WITH raw AS (
    SELECT * FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM feature_cells) WHERE fold <> home_fold
), fills AS (
    SELECT fold, feature, coalesce(quantile_cont(x, 0.5), 0) AS fill FROM raw GROUP BY ALL
), caps AS (
    SELECT fold, feature, quantile_cont(coalesce(x, fill), 0.99) AS cap
    FROM raw JOIN fills USING (fold, feature)
    WHERE feature IN ('income', 'spend_per_recorded_purchase', 'deal_share_proxy', 'spend_to_income_proxy')
    GROUP BY ALL
)
SELECT fold, feature, response, fill, cap, least(coalesce(x, fill), cap) AS x
FROM raw JOIN fills USING (fold, feature) LEFT JOIN caps USING (fold, feature)
