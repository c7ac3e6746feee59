SELECT segmenter_name, segment, count(*) AS customers,
    count(*) / (SELECT count(*) FROM segment_features) AS customer_share,
    avg(COLUMNS(f.* EXCLUDE (customer_id))) AS "\0_mean",
    median(f.income) AS income_median, median(total_spend) AS total_spend_median,
    median(total_purchases) AS total_purchases_median, avg(response) AS response_rate
FROM segment_assignment
    JOIN segment_features f USING (customer_id)
    JOIN (SELECT customer_id, response FROM clean_customers) USING (customer_id)
GROUP BY segmenter_name, segment
