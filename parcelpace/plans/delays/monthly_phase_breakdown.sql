SELECT purchase_month,
       count(*) AS n_orders,
       sum(seller_s) / count(*) / 86400 AS avg_seller_days,
       sum(carrier_s) / count(*) / 86400 AS avg_carrier_days
FROM (SELECT purchase_month, order_id, max(seller_s) AS seller_s, max(carrier_s) AS carrier_s
      FROM {timed_orders} WHERE judged AND seller_s IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
