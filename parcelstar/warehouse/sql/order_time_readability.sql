-- uses: order_timelines
WITH totals AS (
    SELECT
        unnest([
            'order_purchase_timestamp',
            'order_approved_at',
            'order_delivered_carrier_date',
            'order_delivered_customer_date',
            'order_estimated_delivery_date'
        ]) AS column_name,
        unnest([
            [count(order_purchase_timestamp), count(purchased_at)],
            [count(order_approved_at), count(approved_at)],
            [count(order_delivered_carrier_date), count(handed_over_at)],
            [count(order_delivered_customer_date), count(delivered_at)],
            [count(order_estimated_delivery_date), count(estimated_at)]
        ]) AS present_and_readable,
        count(*) AS orders
    FROM order_timelines
)
SELECT
    column_name,
    present_and_readable[2] AS readable_times,
    orders - present_and_readable[1] AS missing_times,
    orders - missing_times - readable_times AS unreadable_times
FROM totals
