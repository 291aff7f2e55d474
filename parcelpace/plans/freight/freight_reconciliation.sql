WITH bucketed AS (
    SELECT CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN NOT EXISTS (FROM raw_orders o WHERE o.order_id = i.order_id)
                    THEN 'unknown_order'
                WHEN NOT EXISTS (FROM {timed_orders} o WHERE o.order_id = i.order_id AND recorded)
                    THEN 'no_purchase_time'
                ELSE 'loaded' END AS bucket,
           freight_value, 1 AS one
    FROM raw_order_items i
    UNION ALL
    SELECT 'fact', freight_value, 1 FROM {order_deliveries} WHERE recorded
)
SELECT bucket,
       count(one) AS n_rows,
       coalesce(sum(freight_value::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS freight_total
FROM (VALUES ('no_order_id'), ('unknown_order'), ('no_purchase_time'), ('loaded'), ('fact'))
    AS buckets(bucket)
LEFT JOIN bucketed USING (bucket)
GROUP BY 1
