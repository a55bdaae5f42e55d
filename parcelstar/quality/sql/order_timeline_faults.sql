-- uses: order_timelines
SELECT order_id, fault
FROM (
    SELECT
        order_id,
        list_count([
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
        ]) > list_count([
            purchased_at, approved_at, handed_over_at, delivered_at, estimated_at
        ]) AS unreadable_time,
        purchased_at IS NULL AS no_purchase_time,
        estimated_at IS NULL AS no_estimate,
        delivered_at IS NULL AND order_status = 'delivered' AS delivered_without_time,
        delivered_at IS NOT NULL AND order_status IS DISTINCT FROM 'delivered'
            AS time_without_delivered,
        approved_at < purchased_at
            OR handed_over_at < greatest(purchased_at, approved_at)
            OR delivered_at < greatest(purchased_at, approved_at, handed_over_at)
            AS steps_out_of_order
    FROM order_timelines
) UNPIVOT (applies FOR fault IN (COLUMNS(* EXCLUDE (order_id))))
WHERE applies
