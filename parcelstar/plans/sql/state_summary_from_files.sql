-- uses: loaded_records, exported_customers, exported_products
WITH latest AS (
    FROM loaded_records
    WHERE fields[1] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, fields[1]
        ORDER BY received_at DESC, file_id DESC, record_number DESC
    ) = 1
),
raw_orders AS (
    SELECT
        fields[1] AS order_id,
        fields[2] AS customer_id,
        fields[3] AS order_status,
        fields[4] AS order_purchase_timestamp,
        fields[5] AS order_approved_at,
        fields[6] AS order_delivered_carrier_date,
        fields[7] AS order_delivered_customer_date,
        fields[8] AS order_estimated_delivery_date
    FROM latest
    WHERE table_name = 'raw_orders'
),
raw_order_items AS (
    SELECT
        fields[1] AS order_id,
        try_cast(fields[2] AS INTEGER) AS order_item_id,
        fields[3] AS product_id,
        try_cast(fields[6] AS DOUBLE) AS price,
        try_cast(fields[7] AS DOUBLE) AS freight_value
    FROM loaded_records
    WHERE table_name = 'raw_order_items'
),
raw_category_translation AS (
    SELECT fields[1] AS product_category_name, fields[2] AS product_category_name_english
    FROM latest
    WHERE table_name = 'raw_category_translation'
),
raw_customers AS (FROM exported_customers),
raw_products AS (SELECT DISTINCT ON (product_id) * FROM exported_products ORDER BY received_at DESC),
model_rows AS (SELECT customer_state, count(*) AS orders FROM {training_features} GROUP BY ALL)
SELECT customer_state, total_orders, late_orders, late_pct, coalesce(orders, 0) AS model_rows
FROM {late_by_state}
LEFT JOIN model_rows USING (customer_state)
