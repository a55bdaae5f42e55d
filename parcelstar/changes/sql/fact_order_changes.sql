-- uses: fact_orders, merged_fact_orders
SELECT if(order_id IN (SELECT order_id FROM fact_orders), 'update', 'insert') AS change_type, *
FROM (FROM merged_fact_orders EXCEPT FROM fact_orders)
UNION ALL
SELECT 'delete', *
FROM fact_orders
ANTI JOIN merged_fact_orders USING (order_id)
