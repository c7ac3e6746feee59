-- Every snapshot record and request with its status, score and contact under every bundle.
SELECT source, request_id, requested_at, customer_id, response, group_name, bundle_name,
    coalesce(refusal, if(threshold IS NULL, 'unseen_group', 'scored')) AS status,
    1 / (1 + exp(-margin)) AS score, (score >= threshold)::INT AS contact
FROM (SELECT *, unnest((SELECT list(bundle_name) FROM saved_bundles)) AS bundle_name FROM screened_records)
    LEFT JOIN bundle_margins USING (source, record_id, bundle_name)
    LEFT JOIN (SELECT bundle_name, unnest(thresholds, recursive := true) FROM saved_bundles)
        USING (bundle_name, group_name)
