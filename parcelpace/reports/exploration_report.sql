SELECT 'delivery_duration_median' AS section, 'all' AS label, median_days AS value
FROM {delivery_duration_median}
UNION ALL
SELECT 'delivery_duration_histogram', bin::VARCHAR, n
FROM {delivery_duration_histogram}
UNION ALL
SELECT 'phase_means', phase, avg_days
FROM {phase_means}
UNION ALL
SELECT 'seller_bottlenecks', seller_id, avg_processing_time
FROM {seller_bottlenecks}
UNION ALL
SELECT 'review_box_stats', delivery_status, median
FROM {review_box_stats}
