-- uses: merged_orders
WITH raw_orders AS (FROM merged_orders),
clock AS (SELECT make_timestamp(epoch_us(max(updated_at))) AS latest FROM order_updates)
SELECT
    order_id,
    order_status,
    estimated_at,
    ((FROM clock)::DATE - estimated_at::DATE)::INTEGER AS days_overdue
FROM {order_timelines}
WHERE order_status IN ('created', 'approved', 'shipped') AND estimated_at < (FROM clock)
