-- Every order row with each of its sellers, or once if it has no lines.
SELECT o.*, b.seller_id, b.freight_value, b.primary_category,
       coalesce(s.state, 'UNKNOWN') AS seller_state,
       coalesce(s.state, 'UNKNOWN') || ' -> ' || o.customer_state AS route
FROM {located_orders} o
LEFT JOIN {order_seller_bridge} b USING (order_id)
LEFT JOIN (SELECT seller_id, max(seller_state) AS state
           FROM raw_sellers GROUP BY 1) s USING (seller_id)
