SELECT route, n_deliveries,
       CASE WHEN both_vary THEN r END AS correlation,
       CASE WHEN both_vary THEN slope END AS days_per_freight_unit
FROM (SELECT route, count(*) AS n_deliveries,
             count(DISTINCT cents) > 1 AND count(DISTINCT lead_s) > 1 AS both_vary,
             corr(lead_time_days, freight_value) AS r,
             regr_slope(lead_time_days, freight_value) AS slope
      FROM {charged_deliveries} GROUP BY 1)
