SELECT seller_id,
       (row_number() OVER (ORDER BY avg_processing_time DESC, seller_id))::INTEGER AS position,
       order_volume, avg_processing_time
FROM {seller_processing_times}
QUALIFY position <= 100
