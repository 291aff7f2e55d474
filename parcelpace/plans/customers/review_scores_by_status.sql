SELECT late::INTEGER AS is_delayed,
       review_score,
       CASE WHEN late THEN 'Delayed' ELSE 'On Time' END AS delivery_status
FROM {order_deliveries} JOIN {dim_reviews_load} USING (order_id)
WHERE recorded AND late IS NOT NULL AND review_score IS NOT NULL
