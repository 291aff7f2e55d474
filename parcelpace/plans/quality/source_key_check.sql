WITH per_key AS (
    SELECT 'raw_orders' AS table_name, order_id IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM raw_orders t GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items' AS table_name, order_id IS NULL OR item_seq IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM raw_order_items t GROUP BY order_id, item_seq
    UNION ALL
    SELECT 'raw_products' AS table_name, product_id IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM raw_products t GROUP BY product_id
    UNION ALL
    SELECT 'category_translation' AS table_name, product_category_name IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM category_translation t GROUP BY product_category_name
    UNION ALL
    SELECT 'raw_customers' AS table_name, customer_id IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM raw_customers t GROUP BY customer_id
    UNION ALL
    SELECT 'raw_sellers' AS table_name, seller_id IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM raw_sellers t GROUP BY seller_id
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, order_id IS NULL OR review_id IS NULL AS has_gap,
           count(*) AS n, count(DISTINCT t) AS variants
    FROM raw_order_reviews t GROUP BY order_id, review_id
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       count(n) AS n_distinct,
       coalesce(sum(n) FILTER (has_gap), 0)::BIGINT AS n_null_key_rows,
       count(*) FILTER (n > 1) AS n_repeated_keys,
       count(*) FILTER (variants > 1) AS n_conflicting_keys,
       n_rows = n_distinct AS passed
FROM (VALUES ('raw_orders'), ('raw_order_items'), ('raw_products'), ('category_translation'),
             ('raw_customers'), ('raw_sellers'), ('raw_order_reviews')) tables(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY 1
