SELECT feature, state,
       count(*) AS n_rows,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, state) - 1)::INTEGER
           AS state_index
FROM (SELECT unnest(['seller_state', 'customer_state']) AS feature,
             unnest([seller_state, customer_state]) AS state
      FROM {order_deliveries})
GROUP BY 1, 2
