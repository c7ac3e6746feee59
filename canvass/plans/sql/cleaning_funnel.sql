WITH records AS (SELECT * FROM screened_records WHERE source = 'snapshot')
SELECT 1 AS step_no, 'raw' AS step, count(*) AS rows_remaining FROM campaign_customers
UNION ALL SELECT 2, 'distinct', count(*) FROM records
UNION ALL SELECT 3, 'birth_year', count(*) FROM records WHERE year_birth BETWEEN 1920 AND 1996
UNION ALL SELECT 4, 'income', count(*) FROM records WHERE refusal IS NULL OR refusal LIKE '%date'
UNION ALL SELECT 5, 'eligible', count(*) FROM clean_customers
