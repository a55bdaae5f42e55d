-- The columns of the nine exports in file order, with their types.
SELECT
    table_name,
    len(columns) AS width,
    generate_subscripts(columns, 1) AS place,
    split_part(unnest(columns), ' ', 1) AS column_name,
    split_part(unnest(columns), ' ', 2) AS number_type
FROM (VALUES
    ('raw_orders', [
        'order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
        'order_delivered_carrier_date', 'order_delivered_customer_date',
        'order_estimated_delivery_date']),
    ('raw_order_items', [
        'order_id', 'order_item_id int', 'product_id', 'seller_id', 'shipping_limit_date',
        'price double', 'freight_value double']),
    ('raw_order_payments', [
        'order_id', 'payment_sequential int', 'payment_type', 'payment_installments int',
        'payment_value double']),
    ('raw_order_reviews', [
        'review_id', 'order_id', 'review_score int', 'review_comment_title',
        'review_comment_message', 'review_creation_date', 'review_answer_timestamp']),
    ('raw_customers', [
        'customer_id', 'customer_unique_id', 'customer_zip_code_prefix bigint', 'customer_city',
        'customer_state']),
    ('raw_products', [
        'product_id', 'product_category_name', 'product_weight_g double',
        'product_length_cm double', 'product_height_cm double', 'product_width_cm double']),
    ('raw_sellers', ['seller_id', 'seller_zip_code_prefix bigint', 'seller_city', 'seller_state']),
    ('raw_geolocations', [
        'geolocation_zip_code_prefix bigint', 'geolocation_lat double', 'geolocation_lng double',
        'geolocation_city', 'geolocation_state']),
    ('raw_category_translation', ['product_category_name', 'product_category_name_english'])
) AS declared (table_name, columns)
