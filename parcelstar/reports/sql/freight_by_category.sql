-- uses: fact_orders, dim_products
SELECT
    category_name,
    count(*) AS line_count,
    sum(freight_value::DECIMAL(18, 2))::DOUBLE AS freight,
    sum(freight_value) FILTER (price > 0) / sum(price) FILTER (price > 0) AS freight_per_price,
    sum(freight_value) FILTER (kg > 0) / sum(kg) FILTER (kg > 0) AS freight_per_kg,
    sum(freight_value) FILTER (litres > 0) / sum(litres) FILTER (litres > 0) AS freight_per_litre
FROM raw_order_items
SEMI JOIN fact_orders USING (order_id)
JOIN (
    SELECT *, weight_g / 1000 AS kg, length_cm * height_cm * width_cm / 1000 AS litres
    FROM dim_products
) USING (product_id)
WHERE freight_value IS NOT NULL
GROUP BY ALL
