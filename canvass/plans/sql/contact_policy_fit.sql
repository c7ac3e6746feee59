WITH choices AS (
    SELECT fold, model_name, min(step) FILTER (selection_rate_ratio + 1e-12 >= 0.8) AS first_feasible
    FROM policy_alpha_grid
    GROUP BY ALL
)
SELECT fold, model_name, group_name,
    CASE
        WHEN first_feasible IS NOT NULL THEN 'target_achieved_on_validation'
        WHEN parity_gap IS NULL THEN 'insufficient_groups'
        ELSE 'target_not_achieved_global_fallback'
    END AS status,
    alpha, global_threshold, quantile_threshold, threshold, validation_rows,
    selected / validation_rows AS selection_rate, selection_rate_ratio, f1
FROM blended_thresholds
    JOIN policy_alpha_grid USING (fold, model_name, step, alpha)
    JOIN choices USING (fold, model_name)
WHERE step = coalesce(first_feasible, 0)
