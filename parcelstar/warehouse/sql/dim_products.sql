-- uses: stg_products
SELECT p.* REPLACE (
    coalesce(product_category_name_english, category_name, 'unknown') AS category_name
)
FROM stg_products AS p
LEFT JOIN raw_category_translation ON product_category_name = category_name
