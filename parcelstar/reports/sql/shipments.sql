-- uses: fact_orders
SELECT
    order_id,
    seller_id,
    customer_id,
    is_late_delivery,
    actual_delivery_days,
    sum(price::DECIMAL(18, 2)) AS price,
    sum(freight_value::DECIMAL(18, 2)) AS freight,
    min(due_at) FILTER (strftime(due_at, '%Y-%m-%d %H:%M:%S') = shipping_limit_date) AS handover_due_at
FROM (SELECT *, try_cast(shipping_limit_date AS TIMESTAMP) AS due_at FROM raw_order_items)
JOIN fact_orders USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY ALL
