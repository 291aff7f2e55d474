WITH bought AS (
    FROM {located_orders} WHERE recorded AND buyer IS NOT NULL
), first_deliveries AS (
    FROM bought
    WHERE judged
    QUALIFY row_number() OVER (
        PARTITION BY buyer
        ORDER BY order_delivered_customer_date, order_id, order_estimated_delivery_date
    ) = 1
), buyers AS (
    SELECT late,
           EXISTS (
               FROM bought b
               WHERE b.buyer = f.buyer
                 AND b.order_id <> f.order_id
                 AND b.order_purchase_timestamp > f.order_delivered_customer_date
           ) AS returned
    FROM first_deliveries f
)
SELECT CASE WHEN late THEN 'Delayed' ELSE 'On Time' END AS delivery_status,
       count(*) AS n_buyers,
       count(*) FILTER (returned) AS n_returned,
       100 * n_returned / n_buyers AS return_rate_pct
FROM buyers
GROUP BY 1
