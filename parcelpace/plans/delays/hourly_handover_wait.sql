WITH waits AS (
    SELECT purchase_hour,
           order_id,
           max(date_diff('second', order_purchase_timestamp, order_delivered_carrier_date)) AS s,
           max(order_delivered_carrier_date::DATE - order_purchase_timestamp::DATE) AS days
    FROM {timed_orders}
    WHERE recorded AND order_delivered_carrier_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT purchase_hour,
       count(*) AS n_orders,
       sum(s) / count(*) / 86400 AS avg_wait_days,
       100 * count(*) FILTER (days <= 1) / count(*) AS by_next_day_pct
FROM waits
GROUP BY 1
