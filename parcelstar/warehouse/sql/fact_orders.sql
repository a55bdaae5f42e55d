-- uses: order_timelines, order_item_totals
SELECT
    order_id,
    customer_id,
    product_id,
    purchased_at::DATE AS date_id,
    total_price,
    total_freight,
    (delivered_at::DATE - purchased_at::DATE)::INTEGER AS actual_delivery_days,
    (delivered_at > estimated_at) IS TRUE AS is_late_delivery,
    order_status
FROM order_timelines
LEFT JOIN order_item_totals USING (order_id)
WHERE order_status = 'delivered' AND delivered_at IS NOT NULL
