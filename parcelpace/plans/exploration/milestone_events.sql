SELECT order_id,
       unnest(['Purchased', 'Approved', 'Carrier', 'Delivered']) AS milestone,
       unnest([order_purchase_timestamp, order_approved_at,
               order_delivered_carrier_date, order_delivered_customer_date]) AS ts
FROM raw_orders
WHERE order_id IS NOT NULL
