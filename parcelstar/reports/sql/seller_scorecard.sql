-- uses: shipments, order_timelines
SELECT
    seller_id,
    seller_state,
    count(order_id) AS orders,
    count(*) FILTER (is_late_delivery) AS late_orders,
    count(*) FILTER (handed_over_at > handover_due_at) AS late_handovers,
    avg(actual_delivery_days) AS mean_delivery_days,
    sum(price)::DOUBLE AS revenue
FROM raw_sellers
LEFT JOIN (shipments JOIN order_timelines USING (order_id)) USING (seller_id)
GROUP BY ALL
