WITH charged AS (FROM {charged_deliveries})
SELECT route,
       count(*) AS n_deliveries,
       sum(cents) / count(*) / 100 AS avg_freight,
       100 * count(*) FILTER (late) / count(*) AS delay_rate_pct,
       sum(cents) / count(*) > (SELECT sum(cents) / count(*) FROM charged)
           AND delay_rate_pct > (SELECT 100 * count(*) FILTER (late) / count(*) FROM charged)
           AS overpaid
FROM charged
GROUP BY 1
