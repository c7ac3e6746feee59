-- The model features of every eligible snapshot record and request.
WITH totals AS (
    SELECT *,
        list_sum([0, mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products,
            mnt_gold_prods]) AS spend,
        list_sum([0, num_web_purchases, num_catalog_purchases, num_store_purchases]) AS purchases,
        kidhome::BIGINT + teenhome AS children,
        (marital_status IN ('Married', 'Together')) IS TRUE AS partnered
    FROM screened_records
    WHERE refusal IS NULL
), derived AS (
    SELECT source, record_id, income, recency, complain, num_deals_purchases, num_web_visits_month,
        mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products, mnt_gold_prods,
        num_web_purchases, num_catalog_purchases, num_store_purchases,
        accepted_cmp1, accepted_cmp2, accepted_cmp3, accepted_cmp4, accepted_cmp5,
        income IS NULL AS income_missing,
        2014 - year_birth AS age,
        DATE '2014-06-30' - dt_customer AS tenure_days,
        children AS children_at_home,
        (children > 0) IS TRUE AS has_children_at_home,
        partnered AS has_partner,
        1 + partnered::INT + children AS household_size_proxy,
        spend AS total_spend,
        purchases AS total_purchases,
        spend / nullif(purchases, 0) AS spend_per_recorded_purchase,
        purchases = 0 AS no_recorded_purchases,
        num_deals_purchases / nullif(purchases, 0) AS deal_share_proxy,
        num_web_purchases / nullif(purchases, 0) AS web_share,
        mnt_wines / nullif(spend, 0) AS wine_share,
        mnt_meat_products / nullif(spend, 0) AS meat_share,
        list_sum([0, accepted_cmp1, accepted_cmp2, accepted_cmp3, accepted_cmp4, accepted_cmp5])
            AS prev_accepted,
        spend / income AS spend_to_income_proxy,
        (education = 'Basic') IS TRUE AS education_basic,
        (education = '2n Cycle') IS TRUE AS education_2n_cycle,
        (education = 'Graduation') IS TRUE AS education_graduation,
        (education = 'Master') IS TRUE AS education_master,
        (education = 'PhD') IS TRUE AS education_phd,
        (education IN ('Basic', '2n Cycle', 'Graduation', 'Master', 'PhD')) IS NOT TRUE AS education_unknown,
        (marital_status = 'Unknown') IS TRUE AS marital_unknown
    FROM totals
)
SELECT source, record_id, COLUMNS(* EXCLUDE (source, record_id))::DOUBLE FROM derived
