WITH customer_updates AS (SELECT *, 0::BIGINT AS load_seq FROM raw_customers LIMIT 0)
SELECT * EXCLUDE (load_seq) FROM {customer_dim_upsert}
