-- uses: fact_orders, dim_time
SELECT
    child,
    child_rows,
    child_rows - filled_rows AS null_rows,
    coalesce(list_count(unmatched), 0) AS orphan_rows,
    coalesce(list_unique(unmatched), 0)::BIGINT AS orphan_values
FROM (
    SELECT 'fact_orders.customer_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE
    ) FROM (SELECT customer_id AS v FROM fact_orders)
    UNION ALL
    SELECT 'fact_orders.product_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT product_id FROM raw_products)) IS NOT TRUE
    ) FROM (SELECT product_id AS v FROM fact_orders)
    UNION ALL
    SELECT 'fact_orders.date_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT date_id FROM dim_time)) IS NOT TRUE
    ) FROM (SELECT date_id AS v FROM fact_orders)
    UNION ALL
    SELECT 'raw_order_items.order_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT order_id FROM raw_orders)) IS NOT TRUE
    ) FROM (SELECT order_id AS v FROM raw_order_items)
    UNION ALL
    SELECT 'raw_order_payments.order_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT order_id FROM raw_orders)) IS NOT TRUE
    ) FROM (SELECT order_id AS v FROM raw_order_payments)
    UNION ALL
    SELECT 'raw_order_reviews.order_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT order_id FROM raw_orders)) IS NOT TRUE
    ) FROM (SELECT order_id AS v FROM raw_order_reviews)
    UNION ALL
    SELECT 'raw_order_items.seller_id', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE
    ) FROM (SELECT seller_id AS v FROM raw_order_items)
    UNION ALL
    SELECT 'raw_customers.customer_zip_code_prefix', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT geolocation_zip_code_prefix FROM raw_geolocations)) IS NOT TRUE
    ) FROM (SELECT customer_zip_code_prefix AS v FROM raw_customers)
    UNION ALL
    SELECT 'raw_products.product_category_name', count(*), count(v), list(v::VARCHAR) FILTER (
        (v IN (SELECT product_category_name FROM raw_category_translation)) IS NOT TRUE
    ) FROM (SELECT product_category_name AS v FROM raw_products)
) AS links (child, child_rows, filled_rows, unmatched)
