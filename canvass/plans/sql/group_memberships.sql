-- One row per eligible customer and audit attribute.
SELECT * FROM audit_groups UNPIVOT (group_name FOR attribute IN (COLUMNS(* EXCLUDE (customer_id))))
