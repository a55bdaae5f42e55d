-- uses: stg_orders, stg_order_items, stg_order_payments, stg_customers, stg_sellers, stg_products
-- uses: stg_geolocation, dim_customers, dim_products, dim_time, fact_orders
SELECT
    model,
    if(starts_with(model, 'stg_'), 'view', 'table') AS materialized,
    row_count,
    coalesce(len([kind FOR kind IN flatten(value_kinds) IF kind = 'NULL']), 0) AS null_fields
FROM (
    SELECT 'stg_orders', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_orders AS t
    UNION ALL
    SELECT 'stg_order_items', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_order_items AS t
    UNION ALL
    SELECT 'stg_order_payments', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_order_payments AS t
    UNION ALL
    SELECT 'stg_customers', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_customers AS t
    UNION ALL
    SELECT 'stg_sellers', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_sellers AS t
    UNION ALL
    SELECT 'stg_products', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_products AS t
    UNION ALL
    SELECT 'stg_category', count(*), list(json_type(to_json(t), '$.*'))
    FROM raw_category_translation AS t
    UNION ALL
    SELECT 'stg_geolocation', count(*), list(json_type(to_json(t), '$.*'))
    FROM stg_geolocation AS t
    UNION ALL
    SELECT 'dim_customers', count(*), list(json_type(to_json(t), '$.*'))
    FROM dim_customers AS t
    UNION ALL
    SELECT 'dim_products', count(*), list(json_type(to_json(t), '$.*'))
    FROM dim_products AS t
    UNION ALL
    SELECT 'dim_time', count(*), list(json_type(to_json(t), '$.*'))
    FROM dim_time AS t
    UNION ALL
    SELECT 'fact_orders', count(*), list(json_type(to_json(t), '$.*'))
    FROM fact_orders AS t
) AS sizes (model, row_count, value_kinds)
