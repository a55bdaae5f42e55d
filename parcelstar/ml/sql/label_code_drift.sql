-- uses: labelled_orders, label_codes
SELECT
    feature,
    label,
    refit_rows,
    (row_number() OVER (PARTITION BY feature ORDER BY label) - 1)::INTEGER AS refit_code,
    code AS training_code,
    refit_code IS DISTINCT FROM code AS shifted
FROM (
    SELECT 'customer_state', customer_state, count(*) FROM labelled_orders GROUP BY customer_state
    UNION ALL
    SELECT 'category_name', category_name, count(*) FROM labelled_orders GROUP BY category_name
) AS refit (feature, label, refit_rows)
LEFT JOIN label_codes USING (feature, label)
