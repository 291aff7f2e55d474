WITH low_rated AS (
    SELECT order_id FROM {dim_reviews_load} WHERE review_score <= 2
)
SELECT coalesce(s.seller_state, 'UNKNOWN') AS seller_state,
       coalesce(s.seller_city, 'UNKNOWN') AS seller_city,
       count(*) AS n_deliveries,
       count(*) FILTER (is_delayed = 1) AS n_delayed,
       count(DISTINCT customer_unique_id) AS n_buyers,
       count(*) FILTER (order_id IN (FROM low_rated)) AS n_low_rated
FROM {fact_deliveries_build} f
JOIN {dim_sellers_load} s USING (seller_id)
LEFT JOIN {dim_customers_load} c USING (customer_id)
GROUP BY 1, 2
