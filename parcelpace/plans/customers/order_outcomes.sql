-- One row per delivered order with known lateness.
SELECT order_id,
       min(purchase_month) AS purchase_month,
       CASE WHEN bool_or(late) THEN 'Delayed' ELSE 'On Time' END AS delivery_status,
       greatest(ceil(max(breach_s) / 86400), 0)::INTEGER AS days_late
FROM {timed_orders}
WHERE judged
GROUP BY 1
