SELECT record_id AS customer_id, feature, weight * (z - avg(z) OVER (PARTITION BY feature)) AS shap_value,
    avg(margin) OVER () AS base_value, margin
FROM bundle_inputs JOIN bundle_margins USING (source, record_id, bundle_name)
WHERE source = 'snapshot' AND bundle_name = 'linear'
