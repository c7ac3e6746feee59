SELECT segmenter_name, segment, feature, count(*) AS customers, avg(z) AS mean_z
FROM segment_assignment JOIN scaled_segment_cells USING (customer_id)
GROUP BY ALL
