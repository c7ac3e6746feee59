SELECT customer_id,
    CASE
        WHEN 2014 - year_birth < 35 THEN 'Under 35'
        WHEN 2014 - year_birth < 50 THEN '35–49'
        WHEN 2014 - year_birth < 65 THEN '50–64'
        ELSE '65+'
    END AS age_band,
    if(income IS NULL, 'Unknown', 'Q' || (1 + len(list_filter(edges, lambda edge: edge < income))))
        AS income_quartile,
    coalesce(education, 'Unknown') AS education,
    group_name AS children_at_home,
    CASE
        WHEN marital_status IN ('Married', 'Together') THEN 'Partnered'
        WHEN marital_status IN ('Single', 'Divorced', 'Widow') THEN 'Not partnered'
        ELSE 'Unknown'
    END AS household
FROM (
    SELECT *, (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) FROM clean_customers) AS edges
    FROM screened_records
    WHERE source = 'snapshot' AND refusal IS NULL
)
