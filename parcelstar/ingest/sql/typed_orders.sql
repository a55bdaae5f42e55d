-- uses: loaded_records
SELECT
    file_id,
    fields[1] AS order_id,
    fields[2] AS customer_id,
    fields[3] AS order_status,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date,
    times[5] AS order_estimated_delivery_date,
    (list_count(fields[4:8]) - list_count(times))::INTEGER AS unreadable_times
FROM (
    SELECT
        *,
        [
            CASE
                WHEN strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t AND t >= '0001'
                    THEN try_cast(t AS TIMESTAMP)
            END
            FOR t IN fields[4:8]
        ] AS times
    FROM loaded_records
    WHERE table_name = 'raw_orders'
)
