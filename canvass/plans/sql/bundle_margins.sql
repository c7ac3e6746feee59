-- Every eligible record's margin under every bundle.
WITH RECURSIVE tree_nodes AS (
    SELECT bundle_name, unnest(nodes, recursive := true) FROM saved_bundles
), vectors AS (
    SELECT source, record_id, bundle_name, list(z ORDER BY place) AS zs FROM bundle_inputs GROUP BY ALL
), walk AS (
    SELECT source, record_id, bundle_name, tree, node FROM vectors JOIN tree_nodes USING (bundle_name) WHERE node = 0
    UNION ALL
    SELECT source, record_id, bundle_name, tree, if(z < cut, left_node, right_node)
    FROM walk
        JOIN tree_nodes USING (bundle_name, tree, node)
        JOIN bundle_inputs USING (source, record_id, bundle_name, feature)
), parts AS (
    SELECT source, record_id, bundle_name, weight * z AS part FROM bundle_inputs WHERE bundle_name = 'linear'
    UNION ALL
    SELECT source, record_id, bundle_name, leaf
    FROM walk JOIN tree_nodes USING (bundle_name, tree, node)
    WHERE feature IS NULL
    UNION ALL
    SELECT source, record_id, bundle_name, anchor.weight * exp(-gamma * list_distance(zs, anchor.coords) ^ 2)
    FROM vectors JOIN (SELECT bundle_name, gamma, unnest(anchors) AS anchor FROM saved_bundles) USING (bundle_name)
)
SELECT source, record_id, bundle_name, intercept + sum(part) AS margin
FROM parts JOIN saved_bundles USING (bundle_name)
GROUP BY source, record_id, bundle_name, intercept
