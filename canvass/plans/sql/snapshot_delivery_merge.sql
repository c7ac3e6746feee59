SELECT * EXCLUDE (file_name, line_no), file_name AS source_file
FROM (SELECT * FROM raw_records UNION ALL BY NAME SELECT * FROM accepted_lines)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
