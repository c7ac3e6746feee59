-- The accepted lines as typed records.
SELECT file_name, line_no, f[1]::BIGINT AS customer_id, f[2]::INT AS year_birth, f[3] AS education,
    f[4] AS marital_status, f[5]::DOUBLE AS income, f[6]::INT AS kidhome, f[7]::INT AS teenhome,
    f[8] AS dt_customer, f[9]::INT AS recency, f[10]::BIGINT AS mnt_wines, f[11]::BIGINT AS mnt_fruits,
    f[12]::BIGINT AS mnt_meat_products, f[13]::BIGINT AS mnt_fish_products,
    f[14]::BIGINT AS mnt_sweet_products, f[15]::BIGINT AS mnt_gold_prods,
    f[16]::INT AS num_deals_purchases, f[17]::INT AS num_web_purchases, f[18]::INT AS num_catalog_purchases,
    f[19]::INT AS num_store_purchases, f[20]::INT AS num_web_visits_month, f[21]::INT AS accepted_cmp3,
    f[22]::INT AS accepted_cmp4, f[23]::INT AS accepted_cmp5, f[24]::INT AS accepted_cmp1,
    f[25]::INT AS accepted_cmp2, f[26]::INT AS complain, f[27]::INT AS z_cost_contact,
    f[28]::INT AS z_revenue, f[29]::INT AS response
FROM judged_lines
WHERE verdict = 'accepted'
