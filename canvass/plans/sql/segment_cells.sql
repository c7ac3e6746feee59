-- One row per segmented customer and feature.
SELECT * FROM segment_features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
