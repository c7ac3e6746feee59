-- The decisions of campaigns, of folds, of pooled policies and of bundles, once per audit attribute.
WITH fold_edges AS (
    SELECT fold, (
        SELECT quantile_cont(income, [0.25, 0.5, 0.75]) FROM clean_customers
        WHERE customer_id NOT IN (SELECT customer_id FROM fold_scores logged WHERE logged.fold = folds.fold)
    ) AS edges
    FROM (SELECT DISTINCT fold FROM fold_scores) folds
), decided AS (
    SELECT * FROM frozen_policy_decisions JOIN fold_edges USING (fold)
    WHERE policy_pred IS NOT NULL AND customer_id IN (SELECT customer_id FROM clean_customers)
), sets AS (
    SELECT campaign_id, customer_id, response, contacted AS decision,
        (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) FROM clean_customers) AS edges
    FROM (SELECT DISTINCT * FROM contact_log WHERE contacted IN (0, 1) AND response IN (0, 1))
    UNION ALL BY NAME
    SELECT fold, model_name, customer_id, response, edges, policy_pred AS decision FROM decided
    UNION ALL BY NAME
    SELECT model_name, customer_id, response, edges, unnest(['adjusted', 'global_f1', 'top20']) AS policy,
        unnest([policy_pred, global_pred, top20_pred]) AS decision
    FROM decided
    UNION ALL BY NAME
    SELECT bundle_name, customer_id, response, income_edges AS edges, contact AS decision
    FROM bundle_decisions JOIN saved_bundles USING (bundle_name)
    WHERE source = 'snapshot' AND status = 'scored'
), repeated AS (
    SELECT sets.*, income,
        unnest(['age_band', 'income_quartile', 'education', 'children_at_home', 'household']) AS attribute
    FROM sets LEFT JOIN clean_customers USING (customer_id)
)
SELECT campaign_id, fold, model_name, policy, bundle_name, attribute, response, decision,
    CASE
        WHEN attribute <> 'income_quartile' THEN coalesce(group_name, 'Unknown')
        WHEN income IS NULL OR edges IS NULL THEN 'Unknown'
        ELSE 'Q' || (1 + len(list_filter(edges, lambda edge: edge < income)))
    END AS group_name
FROM repeated LEFT JOIN group_memberships USING (customer_id, attribute)
