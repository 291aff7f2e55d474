WITH phases AS (
    SELECT order_id,
           max(breach_s) AS breach_s, max(seller_s) AS seller_s, max(carrier_s) AS carrier_s
    FROM {timed_orders} WHERE judged AND seller_s IS NOT NULL GROUP BY 1
), on_time AS (
    SELECT count(*) AS n, sum(seller_s) AS seller_sum, sum(carrier_s) AS carrier_sum
    FROM phases WHERE breach_s <= 0
)
SELECT order_id,
       breach_s / 86400 AS days_late,
       seller_s / 86400 AS seller_days,
       carrier_s / 86400 AS carrier_days,
       CASE (SELECT seller_s * n - seller_sum > carrier_s * n - carrier_sum FROM on_time)
           WHEN true THEN 'seller' WHEN false THEN 'carrier' END AS blamed_party
FROM phases
WHERE breach_s > 0
