-- uses: fact_orders, dim_products
SELECT
    customer_state,
    row_number() OVER (
        PARTITION BY customer_state ORDER BY sum(price::DECIMAL(18, 2)) DESC, product_id
    )::INTEGER AS position,
    product_id,
    category_name,
    count(*) AS units,
    sum(price::DECIMAL(18, 2))::DOUBLE AS revenue
FROM raw_order_items
JOIN dim_products USING (product_id)
JOIN (SELECT order_id, customer_id FROM fact_orders) USING (order_id)
JOIN raw_customers USING (customer_id)
WHERE price IS NOT NULL
GROUP BY customer_state, product_id, category_name
QUALIFY position <= 10
