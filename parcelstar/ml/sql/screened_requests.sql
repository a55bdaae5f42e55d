-- uses: training_features
SELECT DISTINCT
    request_id,
    coalesce(r.weight_g, 500) AS weight_g,
    coalesce(r.total_freight, 20) AS total_freight,
    CASE
        WHEN r.weight_g NOT BETWEEN 0 AND 50000 THEN 'weight_out_of_range'
        WHEN r.total_freight NOT BETWEEN 0 AND 500 THEN 'freight_out_of_range'
        WHEN (customer_state IN (SELECT customer_state FROM training_features)) IS NOT TRUE
            THEN 'unknown_state'
        WHEN (category_name IN (SELECT category_name FROM training_features)) IS NOT TRUE
            THEN 'unknown_category'
        ELSE 'ok'
    END AS status
FROM prediction_requests AS r
