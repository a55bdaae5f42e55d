SELECT
    *,
    paid_cents - billed_cents AS gap_cents,
    CASE
        WHEN billed_cents IS NULL THEN 'no_lines'
        WHEN paid_cents IS NULL THEN 'no_payments'
        WHEN gap_cents = 0 THEN 'matched'
        WHEN gap_cents > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome
FROM (
    SELECT
        order_id,
        (
            SELECT sum(round(100 * coalesce(price, 0)) + round(100 * coalesce(freight_value, 0)))
            FROM raw_order_items
            WHERE order_id = o.order_id
        )::BIGINT AS billed_cents,
        (
            SELECT sum(round(100 * coalesce(payment_value, 0)))
            FROM raw_order_payments
            WHERE order_id = o.order_id
        )::BIGINT AS paid_cents
    FROM raw_orders AS o
)
