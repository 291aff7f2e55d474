SELECT 'overall_delay_rate' AS tile, 'all' AS label, delay_rate_pct AS value
FROM {overall_delay_rate}
UNION ALL
SELECT 'monthly_delay_trend', purchase_month::VARCHAR, delay_rate_pct
FROM {monthly_delay_trend}
UNION ALL
SELECT 'review_score_by_delay', delivery_status, avg_review_score
FROM {review_score_by_delay}
UNION ALL
SELECT 'monthly_phase_breakdown', purchase_month::VARCHAR, avg_seller_days + avg_carrier_days
FROM {monthly_phase_breakdown}
UNION ALL
SELECT 'customer_state_performance', customer_state, delay_rate_pct
FROM {customer_state_performance}
UNION ALL
SELECT 'seller_state_performance', seller_state, delay_rate_pct
FROM {seller_state_performance}
UNION ALL
SELECT 'worst_routes', route, delay_rate_pct
FROM {worst_routes}
UNION ALL
SELECT 'hourly_delay_rate', purchase_hour::VARCHAR, delay_rate_pct
FROM {hourly_delay_rate}
UNION ALL
SELECT 'top_bottleneck_sellers', seller_id, avg_processing_time
FROM {top_bottleneck_sellers}
UNION ALL
SELECT 'freight_efficiency', 'all', count(*) FILTER (expensive_and_slow)
FROM {freight_efficiency}
UNION ALL
SELECT 'delivery_failures', order_status, n_orders
FROM {delivery_failures}
