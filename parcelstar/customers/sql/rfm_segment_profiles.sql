-- uses: rfm_scores, segment_names
SELECT
    segment,
    m_score,
    count(*) AS customers,
    sum(frequency)::BIGINT AS orders,
    sum(monetary::DECIMAL(18, 2))::DOUBLE AS revenue,
    avg(recency) AS mean_recency
FROM rfm_scores
JOIN segment_names USING (r_score, f_score)
GROUP BY ALL
