SELECT order_id, seller_id,
       count(*) AS n_items,
       sum(round(freight_value * 100)) / 100 AS freight_value,
       first(t.english ORDER BY item_seq NULLS LAST, product_id NULLS LAST) AS primary_category
FROM raw_order_items
LEFT JOIN (SELECT product_id, max(product_category_name) AS category
           FROM raw_products GROUP BY 1) p USING (product_id)
LEFT JOIN (SELECT product_category_name AS category, max(product_category_name_english) AS english
           FROM category_translation GROUP BY 1) t USING (category)
GROUP BY 1, 2
