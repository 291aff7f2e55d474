SELECT customer_state,
       CASE WHEN order_delivered_carrier_date IS NOT NULL THEN 'with_carrier'
            WHEN order_approved_at IS NOT NULL THEN 'with_seller'
            ELSE 'awaiting_approval' END AS stage,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (order_estimated_delivery_date < TIMESTAMP '2025-01-01')
           AS n_overdue,
       min(order_purchase_timestamp) AS oldest_purchase
FROM {located_orders}
WHERE recorded
  AND order_purchase_timestamp <= TIMESTAMP '2025-01-01'
  AND order_delivered_customer_date IS NULL
  AND (order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))
GROUP BY 1, 2
