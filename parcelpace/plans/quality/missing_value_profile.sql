WITH cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
    UNION ALL
    SELECT 'raw_products' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
    UNION ALL
    SELECT 'category_translation' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM category_translation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
    UNION ALL
    SELECT 'raw_sellers' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, *
    FROM (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM raw_order_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _row)))
), all_columns AS (
    SELECT 'raw_orders' AS table_name, column_name FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'raw_order_items' AS table_name, column_name FROM (DESCRIBE raw_order_items)
    UNION ALL
    SELECT 'raw_products' AS table_name, column_name FROM (DESCRIBE raw_products)
    UNION ALL
    SELECT 'category_translation' AS table_name, column_name FROM (DESCRIBE category_translation)
    UNION ALL
    SELECT 'raw_customers' AS table_name, column_name FROM (DESCRIBE raw_customers)
    UNION ALL
    SELECT 'raw_sellers' AS table_name, column_name FROM (DESCRIBE raw_sellers)
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, column_name FROM (DESCRIBE raw_order_reviews)
)
SELECT table_name, column_name,
       count(_row) AS n_rows,
       count(_row) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) + (n_null > 0)::INTEGER AS n_distinct,
       count(*) FILTER (complete) AS n_complete_rows
FROM all_columns
LEFT JOIN (SELECT *, bool_and(value IS NOT NULL) OVER (PARTITION BY table_name, _row) AS complete
           FROM cells) USING (table_name, column_name)
GROUP BY 1, 2
