-- uses: fact_orders, dim_time
SELECT
    customer_state,
    t.date_id,
    count(*) AS orders,
    count(*) FILTER (is_late_delivery) AS late_orders,
    avg(is_late_delivery::INTEGER) AS late_share
FROM fact_orders AS f
JOIN raw_customers USING (customer_id)
JOIN dim_time AS t ON f.date_id BETWEEN t.date_id - 27 AND t.date_id
GROUP BY ALL
