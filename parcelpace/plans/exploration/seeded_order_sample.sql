SELECT * FROM raw_orders WHERE ('0x' || md5('42:' || order_id)[1:8])::BIGINT <= 429496729
