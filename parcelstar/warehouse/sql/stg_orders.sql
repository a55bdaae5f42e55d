FROM raw_orders
