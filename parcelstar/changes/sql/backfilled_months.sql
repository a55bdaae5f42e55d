-- uses: fact_orders, merged_fact_orders
WITH versions AS (
    SELECT
        *,
        date_trunc('month', date_id)::DATE AS purchase_month,
        (date_id BETWEEN DATE '2018-10-01' AND DATE '2018-12-31') IS TRUE AS rebuilt,
        is_new = rebuilt AS is_kept
    FROM (SELECT *, false AS is_new FROM fact_orders UNION ALL SELECT *, true FROM merged_fact_orders)
)
SELECT
    purchase_month,
    rebuilt,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_kept) AS rows_after,
    count(*) FILTER (is_late_delivery AND NOT is_new) AS late_before,
    count(*) FILTER (is_late_delivery AND is_kept) AS late_after,
    (sum(total_price::DECIMAL(18, 2)) FILTER (is_kept))::DOUBLE AS price_after
FROM versions
WHERE is_kept OR NOT is_new
GROUP BY ALL
