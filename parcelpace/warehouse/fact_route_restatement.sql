WITH restated AS (
    SELECT f.*,
           CASE WHEN f.seller_id = 'UNKNOWN_SELLER' THEN f.seller_state
                ELSE coalesce(s.seller_state, 'UNKNOWN') END AS origin,
           CASE WHEN f.customer_id = 'UNKNOWN_CUSTOMER' THEN f.customer_state
                ELSE coalesce(c.customer_state, 'UNKNOWN') END AS destination
    FROM {fact_deliveries_build} f
    LEFT JOIN {seller_dim_upsert} s USING (seller_id)
    LEFT JOIN {customer_dim_upsert} c USING (customer_id)
)
SELECT order_id, seller_id,
       (year(order_purchase_timestamp) * 100 + month(order_purchase_timestamp))::INTEGER
           AS purchase_month,
       route AS old_route, origin || ' -> ' || destination AS new_route
FROM restated
WHERE origin <> seller_state OR destination <> customer_state
