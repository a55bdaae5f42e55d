-- uses: training_features
SELECT 'customer_state' AS feature, customer_state AS label, state_code AS code
FROM training_features
UNION
SELECT 'category_name', category_name, category_code
FROM training_features
