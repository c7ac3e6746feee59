SELECT * EXCLUDE (source, record_id, request_id, requested_at, refusal, group_name),
    min(customer_id) OVER (
        PARTITION BY year_birth, education, marital_status, income, kidhome, teenhome, dt_customer, recency,
            mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products, mnt_gold_prods,
            num_deals_purchases, num_web_purchases, num_catalog_purchases, num_store_purchases,
            num_web_visits_month, accepted_cmp1, accepted_cmp2, accepted_cmp3, accepted_cmp4, accepted_cmp5,
            complain
    ) AS profile_group
FROM screened_records
WHERE source = 'snapshot' AND refusal IS NULL
