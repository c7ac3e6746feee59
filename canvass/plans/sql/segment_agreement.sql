WITH sizes AS (
    SELECT a.segmenter_name AS segmenter_a, b.segmenter_name AS segmenter_b, count(*) AS size,
        grouping(a.segment, b.segment) AS level, count(*) * (count(*) - 1) / 2 AS pairs
    FROM segment_assignment a JOIN segment_assignment b USING (customer_id)
    WHERE a.segmenter_name < b.segmenter_name
    GROUP BY a.segmenter_name, b.segmenter_name, CUBE (a.segment, b.segment)
), sums AS (
    SELECT segmenter_a, segmenter_b, max(size) AS n,
        sum(pairs) FILTER (level = 0) AS s, sum(pairs) FILTER (level = 1) AS a,
        sum(pairs) FILTER (level = 2) AS b, nullif(sum(pairs) FILTER (level = 3), 0) AS t
    FROM sizes
    GROUP BY ALL
)
SELECT segmenter_a, segmenter_b, n,
    coalesce((s - a * b / t) / nullif((a + b) / 2 - a * b / t, 0), 1) AS adjusted_rand
FROM sums
