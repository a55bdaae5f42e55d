-- uses: training_features, train_test_split, order_timelines
WITH guesses AS (
    SELECT
        split,
        actual_delivery_days AS days,
        avg(days) FILTER (split = 'train') OVER () AS train_mean,
        avg(days) FILTER (split = 'train') OVER (PARTITION BY customer_state) AS state_mean,
        estimated_at::DATE - purchased_at::DATE AS shop_estimate
    FROM training_features
    JOIN train_test_split USING (order_id)
    JOIN order_timelines USING (order_id)
),
misses AS (
    SELECT
        unnest(['train_mean', 'state_mean', 'shop_estimate']) AS predictor,
        unnest([train_mean, coalesce(state_mean, train_mean), shop_estimate]) - days AS miss
    FROM guesses
    WHERE split = 'test'
)
SELECT predictor, count(miss) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM unnest(['train_mean', 'state_mean', 'shop_estimate']) AS predictors (predictor)
LEFT JOIN misses USING (predictor)
GROUP BY ALL
