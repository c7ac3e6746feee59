-- The gaps between the groups of every attribute of every audited set of decisions.
SELECT campaign_id, fold, model_name, policy, bundle_name, attribute,
    sum(n)::BIGINT AS customers, sum(tp + fp)::BIGINT AS contacts,
    count(*) AS group_count, min(n) AS minimum_group_n,
    if(group_count > 1, max(selection_rate) - min(selection_rate), NULL) AS demographic_parity_gap,
    if(group_count > 1, min(selection_rate) / nullif(max(selection_rate), 0), NULL) AS disparate_impact_ratio,
    if(group_count > 1 AND count(tpr) = group_count, max(tpr) - min(tpr), NULL) AS tpr_gap,
    if(group_count > 1 AND count(fpr) = group_count, max(fpr) - min(fpr), NULL) AS fpr_gap,
    if(tpr_gap IS NULL OR fpr_gap IS NULL, NULL, greatest(tpr_gap, fpr_gap)) AS equalised_odds_gap,
    bool_and(tp + fn > 0 AND fp + tn > 0) AS all_groups_have_both_outcomes
FROM audited_groups
GROUP BY campaign_id, fold, model_name, policy, bundle_name, attribute
