-- The latest version of every order: the highest load, then the greatest row.
SELECT * EXCLUDE (load_seq)
FROM (SELECT *, 0::BIGINT AS load_seq FROM raw_orders UNION ALL BY NAME FROM order_updates)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY load_seq DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST,
             order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) = 1
