SELECT route,
       count(*) AS n_orders,
       100 * count(*) FILTER (days <= 0) / count(*) AS on_time_pct,
       list_sort(list(days))[(95 * count(*) + 99) // 100] AS padding_days
FROM (SELECT route, order_id, ceil(max(breach_s) / 86400)::INTEGER AS days
      FROM {order_deliveries} WHERE judged GROUP BY 1, 2)
GROUP BY 1
