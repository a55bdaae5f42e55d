-- uses: fact_orders
WITH purchases AS (
    SELECT
        customer_unique_id,
        date_id,
        date_trunc('month', first(date_id) OVER history)::DATE AS cohort_month,
        first(is_late_delivery) OVER history AS first_was_late
    FROM fact_orders
    JOIN raw_customers USING (customer_id)
    WHERE date_id IS NOT NULL AND customer_unique_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY date_id, order_id)
),
cohorts AS (
    SELECT cohort_month, first_was_late, count(DISTINCT customer_unique_id) AS cohort_persons
    FROM purchases
    GROUP BY ALL
)
SELECT
    cohort_month,
    first_was_late,
    date_diff('month', cohort_month, date_id)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS active_persons,
    cohort_persons,
    active_persons / cohort_persons AS retention
FROM purchases
JOIN cohorts USING (cohort_month, first_was_late)
GROUP BY cohort_month, first_was_late, months_since, cohort_persons
