-- uses: fact_orders, dim_time
SELECT
    year,
    is_peak_season,
    day_of_week,
    count(DISTINCT date_id) AS calendar_days,
    count(order_id) AS orders,
    count(*) FILTER (is_late_delivery) AS late_orders,
    count(order_id) / count(DISTINCT date_id) AS orders_per_day,
    avg(actual_delivery_days) AS mean_delivery_days
FROM dim_time
LEFT JOIN fact_orders USING (date_id)
GROUP BY ALL
