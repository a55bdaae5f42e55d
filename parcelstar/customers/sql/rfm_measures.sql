-- uses: fact_orders
SELECT
    customer_id,
    (DATE '2019-01-01' - max(date_id))::INTEGER AS recency,
    count(*) AS frequency,
    sum(total_price::DECIMAL(18, 2))::DOUBLE AS monetary
FROM fact_orders
GROUP BY ALL
