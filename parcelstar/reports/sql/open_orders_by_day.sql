-- uses: order_timelines, dim_time
SELECT
    date_id,
    customer_state,
    count(*) AS open_orders,
    count(*) FILTER (estimated_at::DATE <= date_id) AS overdue_orders
FROM order_timelines
JOIN raw_customers USING (customer_id)
JOIN dim_time ON date_id >= purchased_at::DATE AND date_id < CASE
    WHEN order_status = 'delivered' THEN delivered_at::DATE
    WHEN order_status IN ('created', 'approved', 'shipped') THEN DATE '9999-12-31'
END
WHERE date_id BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
GROUP BY ALL
