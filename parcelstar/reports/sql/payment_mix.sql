-- uses: fact_orders
SELECT
    * REPLACE (amount::DOUBLE AS amount),
    amount / nullif(sum(amount) OVER (PARTITION BY purchase_month), 0) AS amount_share
FROM (
    SELECT
        date_trunc('month', date_id)::DATE AS purchase_month,
        payment_type,
        count(*) AS payments,
        count(DISTINCT order_id) AS orders,
        sum(payment_value::DECIMAL(18, 2)) AS amount,
        avg(payment_installments) AS mean_installments
    FROM raw_order_payments
    JOIN fact_orders USING (order_id)
    GROUP BY ALL
)
