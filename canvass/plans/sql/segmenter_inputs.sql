-- Each customer's scaled features under each saved segmenter.
SELECT customer_id, segmenter_name,
    list((if(take_log, ln(1 + coalesce(x, fill)), coalesce(x, fill)) - mean) / spread ORDER BY place) AS zs
FROM (
    SELECT segmenter_name, unnest(terms, recursive := true), generate_subscripts(terms, 1) AS place
    FROM saved_segmenters
) JOIN segment_cells USING (feature)
GROUP BY ALL
