-- uses: fact_orders, order_timelines
WITH answers AS (
    SELECT *, try_cast(review_answer_timestamp AS TIMESTAMP) AS answered_at
    FROM raw_order_reviews
    WHERE review_score BETWEEN 1 AND 5
),
scores AS (
    SELECT DISTINCT ON (order_id) order_id, review_score
    FROM answers
    ORDER BY
        if(strftime(answered_at, '%Y-%m-%d %H:%M:%S') = review_answer_timestamp, answered_at, NULL)
            DESC NULLS LAST,
        review_score
)
SELECT
    (delivered_at::DATE - estimated_at::DATE)::INTEGER AS delay_days,
    count(*) AS orders,
    count(review_score) AS reviewed_orders,
    count(*) FILTER (review_score <= 2) AS low_scores,
    avg(review_score) AS mean_score
FROM order_timelines
SEMI JOIN fact_orders USING (order_id)
LEFT JOIN scores USING (order_id)
GROUP BY ALL
