SELECT count(*) AS n_orders, median(delivery_duration_days::DOUBLE) AS median_days
FROM {order_calendar_durations}
