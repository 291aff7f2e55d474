WITH converted AS (
    SELECT customer_id, customer_unique_id,
           try_cast(regexp_extract(customer_zip_code_prefix,
               '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]+)?[\t-\r ]*$', 1) AS INTEGER)
               AS customer_zip_code_prefix,
           customer_city, customer_state, load_seq
    FROM (SELECT *, 0::BIGINT AS load_seq FROM raw_customers
          UNION ALL BY NAME FROM customer_updates)
    WHERE customer_id IS NOT NULL
)
SELECT * FROM converted
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY load_seq DESC, customer_state DESC NULLS LAST, customer_city DESC NULLS LAST,
             customer_zip_code_prefix DESC NULLS LAST, customer_unique_id DESC NULLS LAST) = 1
