SELECT * FROM {seller_bottlenecks} WHERE position <= 10
