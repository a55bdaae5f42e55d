-- uses: order_timelines, order_item_totals
SELECT
    date_trunc('month', purchased_at)::DATE AS purchase_month,
    CASE
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
        WHEN delivered_at IS NULL THEN 'no_delivery_time'
        WHEN c.customer_id IS NULL THEN 'unknown_customer'
        WHEN t.order_id IS NULL THEN 'no_lines'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN total_freight IS NULL OR product_weight_g IS NULL OR customer_state IS NULL
            THEN 'missing_feature'
        WHEN purchased_at IS NULL THEN 'no_purchase_time'
        ELSE 'usable'
    END AS outcome,
    count(*) AS orders
FROM order_timelines AS o
LEFT JOIN raw_customers AS c ON c.customer_id = o.customer_id
LEFT JOIN order_item_totals AS t ON t.order_id = o.order_id
LEFT JOIN raw_products AS p ON p.product_id = t.product_id
GROUP BY ALL
