-- One row per eligible record, bundle and term, with the term's value z.
SELECT source, record_id, bundle_name, feature, place, weight,
    (least(coalesce(x, fill), cap) - mean) / spread AS z
FROM (SELECT bundle_name, unnest(terms, recursive := true), generate_subscripts(terms, 1) AS place FROM saved_bundles)
    JOIN record_cells USING (feature)
