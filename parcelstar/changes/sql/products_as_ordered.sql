-- uses: merged_orders, product_history
WITH raw_orders AS (FROM merged_orders),
ordered AS (
    SELECT order_id, product_id, purchased_at, count(*) AS units
    FROM raw_order_items
    JOIN {order_timelines} USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id,
    o.product_id,
    units,
    version,
    category_name,
    weight_g,
    CASE WHEN version IS NOT NULL THEN valid_to IS NOT NULL END AS outdated
FROM ordered AS o
LEFT JOIN product_history AS h
    ON o.product_id = h.product_id
    AND epoch_us(purchased_at) >= coalesce(epoch_us(valid_from), epoch_us(purchased_at))
    AND epoch_us(purchased_at) < coalesce(epoch_us(valid_to), epoch_us(purchased_at) + 1)
