-- Every order row with its durations in seconds, its lateness and its calendar keys.
SELECT *,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS lead_s,
       date_diff('second', order_approved_at, order_delivered_carrier_date) AS seller_s,
       date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
           AS carrier_s,
       date_diff('second', order_estimated_delivery_date, order_delivered_customer_date)
           AS breach_s,
       order_delivered_customer_date > order_estimated_delivery_date AS late,
       (year(order_purchase_timestamp) * 100 + month(order_purchase_timestamp))::INTEGER
           AS purchase_month,
       hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
       order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AS recorded,
       coalesce(recorded AND order_status = 'delivered' AND late IS NOT NULL, false) AS judged
FROM raw_orders
