-- uses: labelled_orders
SELECT
    *,
    (dense_rank() OVER (ORDER BY customer_state) - 1)::INTEGER AS state_code,
    (dense_rank() OVER (ORDER BY category_name) - 1)::INTEGER AS category_code
FROM labelled_orders
WHERE total_freight IS NOT NULL AND weight_g IS NOT NULL
