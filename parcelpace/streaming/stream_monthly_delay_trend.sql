WITH latest AS MATERIALIZED (FROM {latest_orders})
SELECT * FROM (WITH raw_orders AS (FROM latest) SELECT * FROM {monthly_delay_trend})
