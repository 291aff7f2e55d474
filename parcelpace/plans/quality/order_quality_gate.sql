SELECT count(*) AS n_rows,
       count(DISTINCT [order_id]) AS n_distinct,
       count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS n_invalid,
       n_rows = n_distinct AS passed
FROM raw_orders
