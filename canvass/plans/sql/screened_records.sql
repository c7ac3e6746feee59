-- Distinct snapshot records and scoring requests, normalised, with the first rule that each breaks.
WITH records AS (
    SELECT DISTINCT *, 'snapshot' AS source, customer_id AS record_id FROM raw_records
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (if(isnan(income), NULL, income) AS income),
        'request' AS source, request_id AS record_id
    FROM scoring_requests
), dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(dt_customer, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND dt_customer NOT LIKE '%-0000'
        THEN try_strptime(dt_customer, '%d-%m-%Y')::DATE
    END AS enrolled
    FROM records
)
SELECT * EXCLUDE (enrolled) REPLACE (
        enrolled AS dt_customer,
        CASE
            WHEN marital_status = 'Alone' THEN 'Single'
            WHEN marital_status IN ('Absurd', 'YOLO') THEN 'Unknown'
            ELSE marital_status
        END AS marital_status
    ),
    CASE
        WHEN year_birth IS NULL OR year_birth NOT BETWEEN 1920 AND 1996 THEN 'age_ineligible'
        WHEN income <= 0 OR income >= 600000 THEN 'income_ineligible'
        WHEN dated.dt_customer IS NOT NULL AND enrolled IS NULL THEN 'bad_date'
        WHEN enrolled > DATE '2014-06-30' THEN 'future_date'
    END AS refusal,
    CASE
        WHEN kidhome IS NULL OR teenhome IS NULL THEN 'Unknown'
        WHEN kidhome::BIGINT + teenhome > 0 THEN 'Children at home'
        ELSE 'No children at home'
    END AS group_name
FROM dated
