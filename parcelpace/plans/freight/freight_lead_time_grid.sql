SELECT 10 * floor(cents / 1000)::BIGINT AS freight_from,
       2 * floor(lead_s / 172800)::BIGINT AS lead_days_from,
       count(*) AS n_deliveries,
       count(*) FILTER (late) AS n_delayed
FROM {charged_deliveries}
GROUP BY 1, 2
