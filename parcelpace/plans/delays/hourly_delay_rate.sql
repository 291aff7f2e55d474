SELECT purchase_hour,
       count(*) AS n_orders,
       count(*) FILTER (late) AS n_delayed,
       100 * count(*) FILTER (late) / count(*) AS delay_rate_pct
FROM (SELECT purchase_hour, order_id, bool_or(late) AS late
      FROM {timed_orders} WHERE judged GROUP BY 1, 2)
GROUP BY 1
