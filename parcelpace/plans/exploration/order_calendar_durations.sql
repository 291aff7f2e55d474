SELECT order_id,
       (order_delivered_customer_date::DATE - order_approved_at::DATE)::INTEGER
           AS delivery_duration_days,
       (order_delivered_carrier_date::DATE - order_approved_at::DATE)::INTEGER
           AS seller_processing_calendar_days,
       (order_delivered_customer_date::DATE - order_delivered_carrier_date::DATE)::INTEGER
           AS carrier_transit_calendar_days
FROM raw_orders
WHERE order_status = 'delivered' AND COLUMNS(*) IS NOT NULL
