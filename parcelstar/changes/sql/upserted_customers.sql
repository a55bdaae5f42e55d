-- uses: exported_customers
WITH merged AS (
    FROM exported_customers
    UNION ALL
    FROM raw_customers ANTI JOIN exported_customers USING (customer_id)
),
changed AS (FROM exported_customers EXCEPT FROM raw_customers)
SELECT
    *,
    CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM raw_customers) THEN 'insert'
        WHEN customer_id IN (SELECT customer_id FROM changed) THEN 'update'
        ELSE 'none'
    END AS change_type
FROM (WITH raw_customers AS (FROM merged) FROM {dim_customers})
