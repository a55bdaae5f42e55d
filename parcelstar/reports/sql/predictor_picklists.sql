-- uses: dim_products
SELECT *, row_number() OVER (PARTITION BY picklist ORDER BY choice)::INTEGER AS position
FROM (
    SELECT 'category' AS picklist, category_name AS choice FROM dim_products
    UNION
    SELECT 'state', customer_state FROM raw_customers
)
WHERE choice IS NOT NULL
