-- uses: fact_orders, dim_time
SELECT
    dim_time.*,
    count(order_id) AS orders,
    count(*) FILTER (is_late_delivery) AS late_orders,
    coalesce(sum(actual_delivery_days), 0)::BIGINT AS delivery_days
FROM dim_time
LEFT JOIN fact_orders USING (date_id)
GROUP BY ALL
