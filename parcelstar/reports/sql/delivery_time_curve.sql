-- uses: order_timelines
WITH waits AS (
    SELECT
        customer_state,
        order_status = 'delivered' AND delivered_at::DATE <= DATE '2019-01-01' AS has_arrived,
        (if(has_arrived, delivered_at::DATE, DATE '2019-01-01') - purchased_at::DATE)::INTEGER AS days
    FROM order_timelines
    JOIN raw_customers USING (customer_id)
    WHERE order_status IN ('created', 'approved', 'shipped')
        OR (order_status = 'delivered' AND delivered_at IS NOT NULL)
),
steps AS (
    SELECT
        customer_state,
        days,
        count(*) AS delivered_orders,
        (
            SELECT count(*)
            FROM waits AS other
            WHERE other.customer_state IS NOT DISTINCT FROM own.customer_state
                AND other.days >= own.days
        ) AS waiting_orders
    FROM waits AS own
    WHERE has_arrived AND days >= 0
    GROUP BY customer_state, days
)
SELECT
    *,
    1 - product(1 - delivered_orders / waiting_orders)
        OVER (PARTITION BY customer_state ORDER BY days) AS delivered_share
FROM steps
