-- Every delivered line with its fields and its verdict.
WITH split AS (
    SELECT *, string_split(line_text, chr(9)) AS f,
        bool_or(line_no = 1 AND string_split(line_text, chr(9)) = [
            'customer_id', 'year_birth', 'education', 'marital_status', 'income', 'kidhome', 'teenhome',
            'dt_customer', 'recency', 'mnt_wines', 'mnt_fruits', 'mnt_meat_products', 'mnt_fish_products',
            'mnt_sweet_products', 'mnt_gold_prods', 'num_deals_purchases', 'num_web_purchases',
            'num_catalog_purchases', 'num_store_purchases', 'num_web_visits_month', 'accepted_cmp3',
            'accepted_cmp4', 'accepted_cmp5', 'accepted_cmp1', 'accepted_cmp2', 'complain',
            'z_cost_contact', 'z_revenue', 'response'
        ]) OVER (PARTITION BY file_name) AS header_ok
    FROM snapshot_lines
), malformed AS (
    SELECT DISTINCT file_name, line_no, true AS has_bad_number
    FROM (SELECT file_name, line_no, unnest(f) AS field, generate_subscripts(f, 1) AS place FROM split)
    WHERE field <> '' AND NOT CASE
        WHEN place IN (3, 4, 8) THEN true
        WHEN place = 5 THEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        WHEN NOT regexp_full_match(field, '-?[0-9]+') THEN false
        WHEN place = 1 OR place BETWEEN 10 AND 15 THEN try_cast(field AS BIGINT) IS NOT NULL
        ELSE try_cast(field AS INTEGER) IS NOT NULL
    END
)
SELECT file_name, line_no, header_ok, list_transform(f, lambda field: nullif(field, '')) AS f,
    CASE
        WHEN line_no <= 1 THEN NULL
        WHEN NOT header_ok THEN 'under_bad_header'
        WHEN line_text = '' THEN 'empty_lines'
        WHEN len(split.f) <> 29 THEN 'wrong_width'
        WHEN split.f[1] = '' THEN 'missing_id'
        WHEN has_bad_number THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict
FROM split LEFT JOIN malformed USING (file_name, line_no)
