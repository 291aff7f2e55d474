WITH converted AS (
    SELECT seller_id,
           try_cast(regexp_extract(seller_zip_code_prefix,
               '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]+)?[\t-\r ]*$', 1) AS INTEGER)
               AS seller_zip_code_prefix,
           seller_city, seller_state, load_seq
    FROM (SELECT *, 0::BIGINT AS load_seq FROM raw_sellers UNION ALL BY NAME FROM seller_updates)
    WHERE seller_id IS NOT NULL
)
SELECT * FROM converted
QUALIFY row_number() OVER (PARTITION BY seller_id
    ORDER BY load_seq DESC, seller_state DESC NULLS LAST, seller_city DESC NULLS LAST,
             seller_zip_code_prefix DESC NULLS LAST) = 1
