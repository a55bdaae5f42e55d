-- uses: fact_orders, dim_products, dim_time
SELECT
    grouping(purchase_month, customer_state, category_name)::INTEGER AS rolled_up,
    purchase_month,
    customer_state,
    category_name,
    count(*) AS orders,
    count(*) FILTER (is_late_delivery) AS late_orders,
    sum(total_price::DECIMAL(18, 2))::DOUBLE AS revenue,
    sum(total_freight::DECIMAL(18, 2))::DOUBLE AS freight,
    avg(actual_delivery_days) AS mean_delivery_days
FROM (SELECT *, date_trunc('month', date_id)::DATE AS purchase_month FROM fact_orders)
JOIN dim_time USING (date_id)
JOIN raw_customers USING (customer_id)
JOIN dim_products USING (product_id)
GROUP BY CUBE (purchase_month, customer_state, category_name)
HAVING count(*) > 0
