SELECT customer_state,
       count(*) AS n_orders,
       count(*) FILTER (late) AS n_delayed,
       100 * count(*) FILTER (late) / count(*) AS delay_rate_pct,
       sum(lead_s) / count(*) / 86400 AS avg_lead_time_days,
       sum(breach_s) / count(*) / 86400 AS avg_sla_breach_days
FROM (SELECT customer_state, order_id,
             bool_or(late) AS late, max(lead_s) AS lead_s, max(breach_s) AS breach_s
      FROM {located_orders} WHERE judged GROUP BY 1, 2)
GROUP BY 1
