-- uses: rfm_measures
SELECT
    *,
    (ntile(4) OVER by_recency)::INTEGER AS r_score,
    (ntile(4) OVER by_frequency)::INTEGER AS f_score,
    (ntile(4) OVER by_money)::INTEGER AS m_score
FROM rfm_measures
WINDOW
    by_recency AS (ORDER BY recency DESC NULLS LAST, customer_id),
    by_frequency AS (ORDER BY frequency, customer_id),
    by_money AS (ORDER BY monetary NULLS LAST, customer_id)
