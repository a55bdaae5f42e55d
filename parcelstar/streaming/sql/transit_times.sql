SELECT
    shipped.*,
    min(u.updated_at) AS delivered_at,
    (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6 AS transit_hours
FROM (
    SELECT order_id, min(updated_at) AS shipped_at
    FROM order_updates
    WHERE order_status = 'shipped' AND NOT is_deleted
    GROUP BY ALL
) AS shipped
LEFT JOIN order_updates AS u
    ON u.order_id = shipped.order_id
    AND u.order_status = 'delivered'
    AND NOT u.is_deleted
    AND u.updated_at BETWEEN shipped_at AND shipped_at + INTERVAL 720 HOURS
GROUP BY shipped.order_id, shipped_at
