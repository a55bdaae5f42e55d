SELECT
    product_category_name AS category_native,
    product_category_name_english AS category_english,
    count(product_id) AS products,
    CASE
        WHEN count(product_id) = 0 THEN 'unused'
        WHEN product_category_name_english IS NULL THEN 'untranslated'
        ELSE 'translated'
    END AS status
FROM raw_products
FULL JOIN raw_category_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name, product_category_name_english
