-- Deliveries with known lateness and known freight.
SELECT *, lead_s / 86400 AS lead_time_days, round(freight_value * 100) AS cents
FROM {order_deliveries}
WHERE judged AND freight_value IS NOT NULL
