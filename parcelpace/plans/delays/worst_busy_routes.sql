SELECT route,
       (row_number() OVER (ORDER BY delay_rate_pct DESC, route))::INTEGER AS position,
       n_orders, n_delayed, delay_rate_pct
FROM {route_delay_rates}
WHERE n_orders >= 20
QUALIFY position <= 15
