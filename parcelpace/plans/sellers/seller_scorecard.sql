WITH sold AS (
    FROM {order_deliveries} WHERE recorded
), scores AS (
    SELECT seller_id, sum(review_score) / count(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN {dim_reviews_load} USING (order_id)
    GROUP BY 1
)
SELECT seller_id,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (order_status IN ('canceled', 'unavailable')) AS n_failed,
       count(DISTINCT order_id) FILTER (judged) AS n_delivered,
       count(DISTINCT order_id) FILTER (judged AND late) AS n_delayed,
       100 * n_delayed / nullif(n_delivered, 0) AS delay_rate_pct,
       sum(seller_s) FILTER (seller_s > 0) / count(*) FILTER (seller_s > 0) / 86400
           AS avg_processing_days,
       max(scores.avg_review_score) AS avg_review_score
FROM (SELECT DISTINCT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)
LEFT JOIN sold USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY 1
