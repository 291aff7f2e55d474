SELECT count(*) AS n_orders,
       count(*) FILTER (late) AS n_delayed,
       100 * n_delayed / nullif(n_orders, 0) AS delay_rate_pct,
       100 - delay_rate_pct AS on_time_pct
FROM (SELECT order_id, bool_or(late) AS late FROM {timed_orders} WHERE judged GROUP BY 1)
