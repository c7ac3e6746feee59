WITH fitted AS (
    SELECT fold, model_name, status, alpha, selection_rate_ratio, sum(validation_rows)::BIGINT AS validation_rows
    FROM contact_policy_fit
    GROUP BY ALL
), tested_groups AS (
    SELECT fold, model_name, group_name, count(*) AS size, count(policy_pred) AS decided, avg(policy_pred) AS rate
    FROM frozen_policy_decisions
    GROUP BY ALL
), tested AS (
    SELECT fold, model_name, sum(decided) AS decided, sum(size - decided) AS undecided,
        CASE WHEN count(rate) > 1 THEN min(rate) / nullif(max(rate), 0) END AS test_ratio
    FROM tested_groups
    GROUP BY fold, model_name
)
SELECT fold, model_name, status, alpha, validation_rows, selection_rate_ratio AS validation_ratio,
    coalesce(decided, 0)::BIGINT AS test_rows, coalesce(undecided, 0)::BIGINT AS awaiting_review,
    test_ratio, coalesce(test_ratio + 1e-12 >= 0.8, false) AS parity_holds
FROM fitted LEFT JOIN tested USING (fold, model_name)
