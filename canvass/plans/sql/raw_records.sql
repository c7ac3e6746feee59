-- The raw snapshot with NaN incomes as null.
SELECT * REPLACE (if(isnan(income), NULL, income) AS income) FROM campaign_customers
