SELECT customer_id, segmenter_name, centre.segment AS segment, list_distance(zs, centre.coords) AS distance
FROM segmenter_inputs
    JOIN (SELECT segmenter_name, unnest(centres) AS centre FROM saved_segmenters) USING (segmenter_name)
QUALIFY row_number() OVER (PARTITION BY customer_id, segmenter_name ORDER BY distance, segment) = 1
