SELECT *,
       CASE WHEN order_delivered_customer_date < order_purchase_timestamp
            THEN 'delivered_before_purchase' END AS reject_reason
FROM raw_orders
