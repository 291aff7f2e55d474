SELECT order_id,
       load_seq AS first_load_seq,
       date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400
           AS days_late
FROM order_updates u
WHERE order_id IS NOT NULL
  AND order_delivered_customer_date > order_estimated_delivery_date
  AND NOT EXISTS (FROM {timed_orders} o WHERE o.order_id = u.order_id AND o.late)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_seq, days_late DESC) = 1
