WITH source_rows AS (
    SELECT 'order_customer' AS link, s.customer_id AS value,
           EXISTS (FROM raw_customers t WHERE t.customer_id = s.customer_id) AS found
    FROM raw_orders s
    UNION ALL
    SELECT 'order_item' AS link, s.order_id AS value,
           EXISTS (FROM raw_order_items t WHERE t.order_id = s.order_id) AS found
    FROM raw_orders s
    UNION ALL
    SELECT 'item_order' AS link, s.order_id AS value,
           EXISTS (FROM raw_orders t WHERE t.order_id = s.order_id) AS found
    FROM raw_order_items s
    UNION ALL
    SELECT 'item_product' AS link, s.product_id AS value,
           EXISTS (FROM raw_products t WHERE t.product_id = s.product_id) AS found
    FROM raw_order_items s
    UNION ALL
    SELECT 'item_seller' AS link, s.seller_id AS value,
           EXISTS (FROM raw_sellers t WHERE t.seller_id = s.seller_id) AS found
    FROM raw_order_items s
    UNION ALL
    SELECT 'product_translation' AS link, s.product_category_name AS value,
           EXISTS (FROM category_translation t
                   WHERE t.product_category_name = s.product_category_name) AS found
    FROM raw_products s
    UNION ALL
    SELECT 'review_order' AS link, s.order_id AS value,
           EXISTS (FROM raw_orders t WHERE t.order_id = s.order_id) AS found
    FROM raw_order_reviews s
)
SELECT link,
       count(found) AS n_rows,
       count(found) FILTER (value IS NULL) AS n_null,
       count(value) FILTER (NOT found) AS n_orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (VALUES ('order_customer'), ('order_item'), ('item_order'), ('item_product'),
             ('item_seller'), ('product_translation'), ('review_order')) links(link)
LEFT JOIN source_rows USING (link)
GROUP BY 1
