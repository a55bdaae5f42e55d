-- uses: fact_orders, segment_names
WITH persons AS (
    SELECT
        customer_unique_id,
        (DATE '2019-01-01' - max(date_id))::INTEGER AS recency,
        count(*) AS frequency,
        sum(total_price::DECIMAL(18, 2))::DOUBLE AS monetary
    FROM fact_orders
    JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
),
quartiles AS (
    SELECT
        *,
        (ntile(4) OVER by_recency)::INTEGER AS r_score,
        (ntile(4) OVER by_frequency)::INTEGER AS f_score,
        (ntile(4) OVER by_money)::INTEGER AS m_score
    FROM persons
    WINDOW
        by_recency AS (ORDER BY recency DESC NULLS LAST, customer_unique_id),
        by_frequency AS (ORDER BY frequency, customer_unique_id),
        by_money AS (ORDER BY monetary NULLS LAST, customer_unique_id)
)
SELECT quartiles.*, segment
FROM quartiles
JOIN segment_names USING (r_score, f_score)
