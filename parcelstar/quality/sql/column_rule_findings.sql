SELECT
    column_name,
    row_count,
    row_count - filled_rows AS null_rows,
    filled_rows - valid_rows AS invalid_rows,
    valid_rows = row_count AS passed
FROM (
    SELECT 'raw_orders.order_status', count(*), count(order_status),
        count(*) FILTER (order_status IN ('created', 'approved', 'shipped', 'delivered', 'canceled'))
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers.customer_state', count(*), count(customer_state),
        count(*) FILTER (customer_state GLOB '[A-Z][A-Z]')
    FROM raw_customers
    UNION ALL
    SELECT 'raw_order_items.price', count(*), count(price),
        count(*) FILTER (price > 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items.freight_value', count(*), count(freight_value),
        count(*) FILTER (freight_value >= 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_products.product_weight_g', count(*), count(product_weight_g),
        count(*) FILTER (product_weight_g > 0)
    FROM raw_products
    UNION ALL
    SELECT 'raw_order_payments.payment_value', count(*), count(payment_value),
        count(*) FILTER (payment_value >= 0)
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_payments.payment_installments', count(*), count(payment_installments),
        count(*) FILTER (payment_installments >= 1)
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews.review_score', count(*), count(review_score),
        count(*) FILTER (review_score BETWEEN 1 AND 5)
    FROM raw_order_reviews
) AS rules (column_name, row_count, filled_rows, valid_rows)
