SELECT seller_id,
       count(*) AS order_volume,
       sum(seller_s) / count(*) / 86400 AS avg_processing_time
FROM {order_deliveries}
WHERE recorded AND seller_s > 0 AND seller_id IN (SELECT seller_id FROM raw_sellers)
GROUP BY 1
HAVING count(*) > 50
