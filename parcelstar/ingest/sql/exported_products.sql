-- uses: loaded_records
-- The last exported record of each product at each time of receipt.
SELECT
    fields[1] AS product_id,
    fields[2] AS product_category_name,
    try_cast(fields[3] AS DOUBLE) AS product_weight_g,
    try_cast(fields[4] AS DOUBLE) AS product_length_cm,
    try_cast(fields[5] AS DOUBLE) AS product_height_cm,
    try_cast(fields[6] AS DOUBLE) AS product_width_cm,
    received_at
FROM loaded_records
WHERE table_name = 'raw_products' AND fields[1] IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fields[1], received_at ORDER BY file_id DESC, record_number DESC
) = 1
