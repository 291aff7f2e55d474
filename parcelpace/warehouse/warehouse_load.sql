WITH sizes AS (
    SELECT 'dim_customers' AS table_name, count(*) AS n_rows,
           NULL::BIGINT AS n_delayed, NULL::DOUBLE AS freight_total
    FROM {dim_customers_load}
    UNION ALL SELECT 'dim_sellers', count(*), NULL, NULL FROM {dim_sellers_load}
    UNION ALL SELECT 'dim_reviews', count(*), NULL, NULL FROM {dim_reviews_load}
    UNION ALL SELECT 'fact_deliveries', count(*), count(*) FILTER (is_delayed = 1),
                     coalesce(sum(round(freight_value::DOUBLE * 100)) / 100, 0)
    FROM {fact_deliveries_build}
)
SELECT table_name, loaded,
       CASE WHEN loaded THEN n_rows END AS n_rows,
       CASE WHEN loaded THEN n_delayed END AS n_delayed,
       CASE WHEN loaded THEN freight_total END AS freight_total
FROM (SELECT *, (SELECT passed FROM {order_quality_gate}) AS loaded FROM sizes)
