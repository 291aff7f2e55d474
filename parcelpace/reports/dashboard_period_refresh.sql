WITH in_period AS MATERIALIZED (
    SELECT * FROM raw_orders
    WHERE order_purchase_timestamp >= TIMESTAMP '2024-06-15'
      AND order_purchase_timestamp < TIMESTAMP '2024-12-15'
)
SELECT * FROM (WITH raw_orders AS (FROM in_period) SELECT * FROM {dashboard_refresh})
