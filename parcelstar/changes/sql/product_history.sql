-- uses: exported_products
WITH records AS (FROM raw_products UNION ALL BY NAME FROM exported_products),
openers AS (
    FROM (WITH raw_products AS (FROM records) FROM {dim_products})
    QUALIFY (category_name, weight_g, length_cm, height_cm, width_cm) IS DISTINCT FROM
        lag((category_name, weight_g, length_cm, height_cm, width_cm))
            OVER (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
)
SELECT
    product_id,
    (row_number() OVER in_order)::INTEGER AS version,
    * EXCLUDE (product_id, received_at),
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
