-- uses: loaded_records
-- The last exported record of each customer.
SELECT
    fields[1] AS customer_id,
    fields[2] AS customer_unique_id,
    try_cast(fields[3] AS BIGINT) AS customer_zip_code_prefix,
    fields[4] AS customer_city,
    fields[5] AS customer_state
FROM loaded_records
WHERE table_name = 'raw_customers' AND fields[1] IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fields[1] ORDER BY received_at DESC, file_id DESC, record_number DESC
) = 1
