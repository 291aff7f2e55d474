WITH outcomes AS (
    SELECT order_approved_at < order_purchase_timestamp AS approval_before_purchase,
           order_delivered_carrier_date < order_approved_at AS handover_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivery_before_handover,
           order_delivered_customer_date < order_purchase_timestamp AS delivery_before_purchase,
           order_estimated_delivery_date < order_purchase_timestamp AS estimate_before_purchase,
           CASE WHEN order_status = 'delivered'
                THEN order_delivered_customer_date IS NULL END AS delivered_without_time,
           CASE WHEN order_delivered_customer_date IS NOT NULL
                THEN order_status IS DISTINCT FROM 'delivered' END AS time_without_delivered
    -- A row of nulls is tested by no check, but keeps every check in the result.
    FROM (FROM raw_orders UNION ALL BY NAME SELECT NULL AS order_id)
)
SELECT check_name,
       count(failed) AS n_tested,
       count(*) FILTER (failed) AS n_failed,
       100 * n_failed / nullif(n_tested, 0) AS failed_pct
FROM outcomes UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(*)))
GROUP BY 1
