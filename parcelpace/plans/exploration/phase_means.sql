SELECT unnest(['Seller Processing Time', 'Carrier Transit Time']) AS phase,
       unnest([sum(seller_processing_calendar_days) / count(*),
               sum(carrier_transit_calendar_days) / count(*)]) AS avg_days
FROM {order_calendar_durations}
