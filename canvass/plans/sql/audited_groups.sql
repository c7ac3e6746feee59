-- Rates with Wilson intervals for every group of every audited set of decisions.
WITH counts AS (
    SELECT * EXCLUDE (response, decision), count(*) AS n,
        count(*) FILTER (decision = 1 AND response = 1) AS tp,
        count(*) FILTER (decision = 1 AND response = 0) AS fp,
        count(*) FILTER (decision = 0 AND response = 0) AS tn,
        count(*) FILTER (decision = 0 AND response = 1) AS fn
    FROM audited_decisions
    GROUP BY ALL
), rates AS (
    SELECT *, 1.959963984540054::DOUBLE AS z, nullif(tp + fn, 0) AS m, (tp + fp) / n AS p FROM counts
)
SELECT * EXCLUDE (z, m, p), p AS selection_rate, (tp + fn) / n AS response_rate, tp / m AS tpr,
    fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fp, 0) AS "precision",
    (2 * n * p + z * z - z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z)) AS selection_wilson_low,
    (2 * n * p + z * z + z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z)) AS selection_wilson_high,
    (2 * tp + z * z - z * sqrt(z * z + 4 * tp * (1 - tpr))) / (2 * (m + z * z)) AS tpr_wilson_low,
    (2 * tp + z * z + z * sqrt(z * z + 4 * tp * (1 - tpr))) / (2 * (m + z * z)) AS tpr_wilson_high
FROM rates
