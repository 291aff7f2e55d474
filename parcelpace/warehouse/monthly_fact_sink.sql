SELECT strftime(order_purchase_timestamp, '%Y%m')::INTEGER AS purchase_month,
       count(*) AS n_rows,
       count(DISTINCT order_id) AS n_orders,
       count(*) FILTER (is_delayed = 1) AS n_delayed,
       sum(round(freight_value::DOUBLE * 100)) / 100 AS freight_total,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM {fact_deliveries_build}
GROUP BY 1
