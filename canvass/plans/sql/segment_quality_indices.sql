WITH cells AS (
    SELECT segmenter_name, segment, customer_id, unnest(zs) AS z, generate_subscripts(zs, 1) AS place
    FROM segmenter_inputs JOIN segment_assignment USING (customer_id, segmenter_name)
), customers AS (
    SELECT segmenter_name, segment, sum((z - own) ^ 2) AS within, sum((own - overall) ^ 2) AS apart,
        list(own ORDER BY place) AS centroid
    FROM (
        SELECT *, avg(z) OVER (PARTITION BY segmenter_name, segment, place) AS own,
            avg(z) OVER (PARTITION BY segmenter_name, place) AS overall
        FROM cells
    )
    GROUP BY segmenter_name, segment, customer_id
), segments AS (
    SELECT segmenter_name, segment, count(*) AS size, sum(within) AS inertia, sum(apart) AS apart,
        avg(sqrt(within)) AS scatter, any_value(centroid) AS centroid
    FROM customers
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max((a.scatter + b.scatter) / list_distance(a.centroid, b.centroid)) FROM segments b
        WHERE b.segmenter_name = a.segmenter_name AND b.segment <> a.segment
    ) AS worst
    FROM segments a
)
SELECT segmenter_name, sum(size)::BIGINT AS n, count(*)::INT AS k, sum(inertia) AS inertia,
    CASE WHEN k IN (1, n) THEN NULL WHEN sum(inertia) = 0 THEN 1
        ELSE (sum(apart) / (k - 1)) / (sum(inertia) / (n - k)) END AS calinski_harabasz,
    if(k IN (1, n), NULL, avg(worst)) AS davies_bouldin,
    min(size) AS smallest_segment_n, max(size) AS largest_segment_n
FROM compared
GROUP BY segmenter_name
