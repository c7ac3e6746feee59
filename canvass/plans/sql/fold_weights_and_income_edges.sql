SELECT fold, count(*) AS n, count(*) FILTER (response = 1) AS positives, n - positives AS negatives,
    n / nullif(2 * positives, 0) AS positive_weight, n / nullif(2 * negatives, 0) AS negative_weight,
    negatives / greatest(positives, 1) AS positive_scale,
    quantile_cont(income, 0.25) AS edge_1, quantile_cont(income, 0.5) AS edge_2,
    quantile_cont(income, 0.75) AS edge_3, (edge_1 < edge_2 AND edge_2 < edge_3) IS TRUE AS edges_usable
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM clean_customers)
WHERE fold <> (profile_group % 5 + 5) % 5 + 1
GROUP BY fold
