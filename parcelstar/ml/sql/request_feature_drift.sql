-- uses: training_features
WITH sides AS (
    SELECT 'training' AS side, total_freight, weight_g, customer_state, category_name
    FROM training_features
    UNION ALL
    SELECT 'requests', total_freight, weight_g, customer_state, category_name
    FROM (SELECT DISTINCT * FROM prediction_requests)
),
counts AS (
    SELECT
        feature,
        number,
        label,
        count(*) FILTER (side = 'training') AS trained,
        count(*) FILTER (side = 'requests') AS requested
    FROM (
        SELECT
            side,
            unnest(['total_freight', 'weight_g', 'customer_state', 'category_name']) AS feature,
            unnest([total_freight, weight_g, NULL, NULL]) AS number,
            unnest([NULL, NULL, customer_state, category_name]) AS label
        FROM sides
    )
    WHERE number IS NOT NULL OR label IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        nullif(sum(trained) OVER whole, 0) AS all_trained,
        nullif(sum(requested) OVER whole, 0) AS all_requested,
        trained / all_trained - requested / all_requested AS gap,
        sum(trained) OVER up_to / all_trained - sum(requested) OVER up_to / all_requested AS gap_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY number)
)
SELECT
    feature,
    coalesce(sum(trained), 0)::BIGINT AS training_values,
    coalesce(sum(requested), 0)::BIGINT AS request_values,
    if(count(label) > 0, sum(abs(gap)) / 2, max(abs(gap_so_far))) AS distance
FROM unnest(['total_freight', 'weight_g', 'customer_state', 'category_name']) AS features (feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
