-- Orders with their times read. A time is readable if writing it out again gives the same text.
SELECT
    * EXCLUDE (times),
    times[1] AS purchased_at,
    times[2] AS approved_at,
    times[3] AS handed_over_at,
    times[4] AS delivered_at,
    times[5] AS estimated_at
FROM (
    SELECT
        *,
        [
            CASE
                WHEN strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t AND t >= '0001'
                    THEN try_cast(t AS TIMESTAMP)
            END
            FOR t IN [
                order_purchase_timestamp,
                order_approved_at,
                order_delivered_carrier_date,
                order_delivered_customer_date,
                order_estimated_delivery_date
            ]
        ] AS times
    FROM raw_orders
)
