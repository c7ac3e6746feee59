SELECT fold, model_name, step, alpha,
    coalesce(2 * sum(tp) / nullif(sum(positives + selected), 0), 0) AS f1,
    sum(selected) / sum(validation_rows) AS contact_fraction,
    if(count(*) > 1, min(rate) / nullif(max(rate), 0), NULL) AS selection_rate_ratio,
    if(count(*) > 1, max(rate) - min(rate), NULL) AS parity_gap
FROM (SELECT *, selected / validation_rows AS rate FROM blended_thresholds)
GROUP BY fold, model_name, step, alpha
