-- Every order row with its destination state and its buyer.
SELECT o.*, coalesce(c.state, 'UNKNOWN') AS customer_state, c.buyer
FROM {timed_orders} o
LEFT JOIN (SELECT customer_id, max(customer_state) AS state, max(customer_unique_id) AS buyer
           FROM raw_customers GROUP BY 1) c USING (customer_id)
