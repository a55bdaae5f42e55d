-- uses: merged_orders
WITH raw_orders AS (FROM merged_orders)
FROM {fact_orders}
