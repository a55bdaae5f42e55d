-- uses: dim_customers, dim_products, dim_time, fact_orders
WITH keyed_rows (table_name, key, content) AS (
    SELECT 'dim_customers', [customer_id], to_json(t) FROM dim_customers AS t
    UNION ALL SELECT 'dim_products', [product_id], to_json(t) FROM dim_products AS t
    UNION ALL SELECT 'dim_time', [date_id::VARCHAR], to_json(t) FROM dim_time AS t
    UNION ALL SELECT 'fact_orders', [order_id], to_json(t) FROM fact_orders AS t
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id::VARCHAR], to_json(t)
        FROM raw_order_items AS t
    UNION ALL SELECT 'raw_order_payments', [order_id, payment_sequential::VARCHAR], to_json(t)
        FROM raw_order_payments AS t
    UNION ALL SELECT 'raw_order_reviews', [review_id], to_json(t) FROM raw_order_reviews AS t
),
keys AS (
    SELECT table_name, key, count(*) AS key_rows, count(DISTINCT content::VARCHAR) AS variants
    FROM keyed_rows
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(key_rows), 0)::BIGINT AS row_count,
    count(key) AS distinct_keys,
    count(*) FILTER (key_rows > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    count(*) FILTER (key_rows > 1 OR list_count(key) < len(key)) = 0 AS passed
FROM unnest([
    'dim_customers', 'dim_products', 'dim_time', 'fact_orders',
    'raw_order_items', 'raw_order_payments', 'raw_order_reviews'
]) AS tested (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
