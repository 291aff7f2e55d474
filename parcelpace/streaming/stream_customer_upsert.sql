SELECT * FROM {customer_dim_upsert}
