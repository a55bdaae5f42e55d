SELECT * EXCLUDE (updated_at, received_at, is_deleted, update_id), update_id AS last_update_id
FROM (
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)
WHERE is_deleted IS NOT TRUE
