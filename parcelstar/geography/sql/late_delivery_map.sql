-- uses: fact_orders, dim_customers
SELECT
    if(lng IS NULL, NULL, floor(lat))::INTEGER AS cell_lat,
    if(lat IS NULL, NULL, floor(lng))::INTEGER AS cell_lng,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (is_late_delivery) AS late_orders,
    avg(actual_delivery_days) AS mean_delivery_days
FROM fact_orders
JOIN dim_customers USING (customer_id)
GROUP BY ALL
