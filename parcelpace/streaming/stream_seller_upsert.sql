SELECT * FROM {seller_dim_upsert}
