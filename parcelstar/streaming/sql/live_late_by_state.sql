-- uses: merged_orders
WITH raw_orders AS (FROM merged_orders)
SELECT * EXCLUDE (late_label, position) FROM {late_by_state}
