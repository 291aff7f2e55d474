SELECT order_id,
       coalesce(customer_id, 'UNKNOWN_CUSTOMER') AS customer_id,
       coalesce(seller_id, 'UNKNOWN_SELLER') AS seller_id,
       coalesce(order_status, 'UNKNOWN') AS order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       (lead_s / 86400)::FLOAT AS lead_time_days,
       (seller_s / 86400)::FLOAT AS seller_processing_days,
       (carrier_s / 86400)::FLOAT AS carrier_transit_days,
       (breach_s / 86400)::FLOAT AS sla_breach_days,
       late::INTEGER AS is_delayed,
       freight_value::FLOAT AS freight_value,
       purchase_hour, route, customer_state, seller_state, primary_category
FROM {order_deliveries}
WHERE recorded
