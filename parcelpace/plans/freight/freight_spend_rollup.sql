WITH spend AS (
    SELECT *,
           freight_value::DECIMAL(20, 2) AS freight,
           order_status IN ('canceled', 'unavailable') AS failed
    FROM {order_deliveries}
    WHERE recorded
)
SELECT purchase_month, route,
       count(*) AS n_deliveries,
       coalesce(sum(freight), 0)::DECIMAL(20, 2) AS freight_total,
       coalesce(sum(freight) FILTER (late), 0)::DECIMAL(20, 2) AS late_freight,
       coalesce(sum(freight) FILTER (failed), 0)::DECIMAL(20, 2) AS failed_freight
FROM spend
GROUP BY ROLLUP (purchase_month, route)
