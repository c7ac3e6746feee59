SELECT fold, model_name, customer_id, group_name, response, score,
    (threshold <= 1 AND score >= threshold - 1e-12)::INT AS policy_pred,
    (score >= f1_threshold.global_threshold)::INT AS global_pred,
    (
        row_number() OVER (PARTITION BY fold, model_name ORDER BY score DESC, customer_id)
            <= (count(*) OVER (PARTITION BY fold, model_name) + 4) // 5
    )::INT AS top20_pred
FROM valid_fold_scores
    LEFT JOIN contact_policy_fit USING (fold, model_name, group_name)
    LEFT JOIN f1_threshold USING (fold, model_name)
WHERE split_role = 'outer_test'
