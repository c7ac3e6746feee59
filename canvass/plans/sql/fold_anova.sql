-- The feature selection of each fold, without the p-values that SQL has no function for.
WITH centred AS (
    SELECT *, avg(x) OVER (PARTITION BY fold, feature) AS overall,
        avg(x) OVER (PARTITION BY fold, feature, response) AS in_class
    FROM fit_cells
), tested AS (
    SELECT fold, feature, min(x) < max(x) AS passed_variance_filter,
        CASE WHEN min(x) < max(x) AND count(DISTINCT response) = 2 AND count(*) > 2
            THEN sum((in_class - overall) ^ 2) / (sum((x - in_class) ^ 2) / (count(*) - 2))
        END AS anova_f
    FROM centred
    GROUP BY fold, feature
), ranked AS (
    SELECT *,
        if(anova_f IS NULL, NULL, 1 + (
            SELECT count(*) FROM tested other
            WHERE other.fold = tested.fold AND other.anova_f > tested.anova_f * (1 + 1e-9)
        ))::INT AS anova_rank,
        strpos((SELECT any_value(f)::VARCHAR FROM customer_features f), '''' || feature || ''':') AS place
    FROM tested
)
SELECT * EXCLUDE (place),
    anova_f IS NOT NULL
        AND row_number() OVER (PARTITION BY fold ORDER BY anova_rank NULLS LAST, place)
            <= 4 * count(*) FILTER (passed_variance_filter) OVER (PARTITION BY fold) // 5 AS selected
FROM ranked
