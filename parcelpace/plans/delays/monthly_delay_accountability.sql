SELECT purchase_month,
       count(*) AS n_late,
       count(*) FILTER (blamed_party = 'seller') AS n_seller,
       count(*) FILTER (blamed_party = 'carrier') AS n_carrier,
       100 * n_seller / nullif(n_seller + n_carrier, 0) AS seller_share_pct
FROM {delay_accountability}
JOIN (SELECT order_id, min(purchase_month) AS purchase_month
      FROM {timed_orders} WHERE judged AND seller_s IS NOT NULL GROUP BY 1) USING (order_id)
GROUP BY 1
