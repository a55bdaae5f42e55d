-- uses: fact_orders
WITH weekly AS (
    SELECT
        customer_state,
        date_trunc('week', date_id)::DATE AS purchase_week,
        count(*) AS orders,
        count(*) FILTER (is_late_delivery) AS late_orders
    FROM fact_orders
    JOIN raw_customers USING (customer_id)
    WHERE date_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(earlier.orders) AS earlier_orders, sum(earlier.late_orders) AS earlier_late
    FROM weekly AS own
    LEFT JOIN weekly AS earlier
        ON earlier.customer_state IS NOT DISTINCT FROM own.customer_state
        AND own.purchase_week - earlier.purchase_week BETWEEN 1 AND 56
    GROUP BY ALL
)
SELECT
    * EXCLUDE (earlier_orders, earlier_late, pooled),
    late_orders / orders AS late_share,
    earlier_late / earlier_orders AS earlier_late_share,
    (late_share - earlier_late_share)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / orders + 1 / earlier_orders)), 0) AS z_score,
    coalesce(z_score >= 3, false) AS is_alert
FROM (SELECT *, (late_orders + earlier_late) / (orders + earlier_orders) AS pooled FROM compared)
