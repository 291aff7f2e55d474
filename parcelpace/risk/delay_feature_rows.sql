WITH encoding AS (FROM {state_index_encoding})
SELECT order_id,
       coalesce(seller_id, 'UNKNOWN_SELLER') AS seller_id,
       seller_state, customer_state,
       s.state_index AS seller_state_index,
       c.state_index AS customer_state_index,
       coalesce(purchase_hour, 12) AS purchase_hour,
       late::INTEGER AS is_delayed
FROM {order_deliveries}
JOIN encoding s ON s.feature = 'seller_state' AND s.state = seller_state
JOIN encoding c ON c.feature = 'customer_state' AND c.state = customer_state
