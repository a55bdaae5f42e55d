-- uses: fact_orders
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM raw_order_items
        WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM fact_orders)
    )
)
SELECT
    one.product_id,
    other.product_id AS other_product_id,
    count(*) AS shared_orders,
    count(*) / one.orders AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM baskets) / other.orders AS lift,
    row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id)::INTEGER
        AS position
FROM baskets AS one
JOIN baskets AS other ON one.order_id = other.order_id AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.orders, other.orders
HAVING count(*) >= 2
