SELECT primary_category,
       count(*) AS n_orders,
       count(*) FILTER (late) AS n_delayed,
       100 * count(*) FILTER (late) / count(*) AS delay_rate_pct,
       sum(lead_s) / count(*) / 86400 AS avg_lead_time_days,
       sum(cents) / 100 AS freight_total
FROM (SELECT coalesce(primary_category, 'UNKNOWN') AS primary_category, order_id,
             bool_or(late) AS late, max(lead_s) AS lead_s, sum(round(freight_value * 100)) AS cents
      FROM {order_deliveries} WHERE judged GROUP BY 1, 2)
GROUP BY 1
