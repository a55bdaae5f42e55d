SELECT * EXCLUDE (shipping_limit_date) FROM raw_order_items
