-- Every cell of the raw snapshot as text, and as a number where its column is numeric.
SELECT column_name, cell,
    CASE
        WHEN column_name IN ('education', 'marital_status', 'dt_customer') THEN 'string'
        WHEN column_name = 'income' THEN 'double'
        WHEN column_name = 'customer_id' OR column_name LIKE 'mnt%' THEN 'bigint'
        ELSE 'int'
    END AS data_type,
    if(data_type = 'string', NULL, try_cast(cell AS DOUBLE)) AS number
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_records) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
