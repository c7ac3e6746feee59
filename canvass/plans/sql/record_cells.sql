-- One row per eligible record and model feature.
SELECT * FROM record_features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (source, record_id))))
