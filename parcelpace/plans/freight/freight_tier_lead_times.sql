SELECT tier,
       count(*) AS n_deliveries,
       min(freight_value) AS min_freight,
       max(freight_value) AS max_freight,
       sum(lead_s) / count(*) / 86400 AS avg_lead_time_days,
       100 * count(*) FILTER (late) / count(*) AS delay_rate_pct
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER ())::INTEGER AS tier
      FROM {charged_deliveries})
GROUP BY 1
