SELECT
    order_id,
    first(product_id ORDER BY order_item_id, product_id NULLS LAST) AS product_id,
    sum(price::DECIMAL(18, 2))::DOUBLE AS total_price,
    sum(freight_value::DECIMAL(18, 2))::DOUBLE AS total_freight
FROM raw_order_items
GROUP BY order_id
