WITH seller_updates AS (SELECT *, 0::BIGINT AS load_seq FROM raw_sellers LIMIT 0)
SELECT * EXCLUDE (load_seq) FROM {seller_dim_upsert}
