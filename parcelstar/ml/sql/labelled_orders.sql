-- uses: fact_orders, dim_products
SELECT
    order_id,
    actual_delivery_days,
    is_late_delivery,
    total_freight,
    weight_g,
    customer_state,
    category_name
FROM fact_orders
JOIN raw_customers USING (customer_id)
JOIN dim_products USING (product_id)
WHERE COLUMNS(['actual_delivery_days', 'customer_state']) IS NOT NULL
