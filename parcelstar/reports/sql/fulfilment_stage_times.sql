-- uses: fact_orders, order_timelines
SELECT
    purchase_month,
    is_late_delivery,
    stage,
    count(*) AS orders,
    avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT
        date_trunc('month', date_id)::DATE AS purchase_month,
        is_late_delivery,
        unnest(['approval', 'handling', 'transit']) AS stage,
        epoch(unnest([
            approved_at - purchased_at, handed_over_at - approved_at, delivered_at - handed_over_at
        ])) / 3600 AS hours
    FROM fact_orders
    JOIN order_timelines USING (order_id)
)
WHERE hours >= 0
GROUP BY ALL
