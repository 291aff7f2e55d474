WITH both_states AS (
    SELECT *, false AS merged
    FROM (WITH order_updates AS (SELECT *, 0::BIGINT AS load_seq FROM raw_orders LIMIT 0)
          SELECT * FROM {latest_fact})
    UNION ALL
    SELECT *, true FROM {latest_fact}
)
SELECT strftime(order_purchase_timestamp, '%Y%m')::INTEGER AS purchase_month,
       count(*) FILTER (NOT merged) AS n_before,
       count(*) FILTER (merged) AS n_after,
       count(*) FILTER (merged AND is_delayed = 1) AS n_delayed_after,
       bool_or(EXISTS (FROM order_updates u WHERE u.order_id = f.order_id)) AS touched
FROM both_states f
GROUP BY 1
