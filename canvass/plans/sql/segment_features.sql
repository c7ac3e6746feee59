WITH derived AS (
    SELECT customer_id, income, 2014 - year_birth AS age_2014, recency,
        DATE '2014-06-30' - dt_customer AS tenure_days,
        list_sum([mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products,
            mnt_gold_prods]) AS total_spend,
        list_sum([num_web_purchases, num_catalog_purchases, num_store_purchases]) AS total_purchases,
        kidhome::BIGINT + teenhome AS children_at_home, num_deals_purchases, num_web_visits_month,
        if(total_spend = 0, 0, mnt_wines / total_spend) AS wine_spend_share,
        if(total_spend = 0, 0, mnt_meat_products / total_spend) AS meat_spend_share,
        if(total_purchases = 0, 0, num_web_purchases / total_purchases) AS web_purchase_share,
        if(total_purchases = 0, 0, num_catalog_purchases / total_purchases) AS catalog_purchase_share
    FROM clean_customers
)
SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE
FROM derived
WHERE (total_spend < 0 OR total_purchases < 0 OR num_deals_purchases < 0 OR num_web_visits_month < 0) IS NOT TRUE
