WITH recorded_orders AS (FROM {timed_orders} WHERE recorded)
SELECT order_status,
       count(DISTINCT order_id) AS n_orders,
       100 * n_orders / (SELECT count(DISTINCT order_id) FROM recorded_orders) AS pct_of_orders
FROM recorded_orders
WHERE order_status IN ('canceled', 'unavailable')
GROUP BY 1
