SELECT seller_id,
       row_number() OVER worst_first AS position,
       n_orders, n_delayed,
       100 * sum(n_delayed) OVER worst_first / sum(n_delayed) OVER () AS cumulative_pct
FROM (SELECT seller_id,
             count(DISTINCT order_id) AS n_orders,
             count(DISTINCT order_id) FILTER (late) AS n_delayed
      FROM {order_deliveries} WHERE judged AND seller_id IS NOT NULL GROUP BY 1)
WHERE n_delayed > 0
WINDOW worst_first AS (ORDER BY n_delayed DESC, seller_id)
