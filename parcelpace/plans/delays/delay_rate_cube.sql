SELECT purchase_month, seller_state, customer_state,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (late) AS n_delayed,
       100 * n_delayed / n_orders AS delay_rate_pct
FROM {order_deliveries}
WHERE judged
GROUP BY CUBE (purchase_month, seller_state, customer_state)
HAVING n_orders > 0
