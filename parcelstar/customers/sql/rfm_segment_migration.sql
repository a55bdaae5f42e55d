-- uses: fact_orders, segment_names
WITH quartiles AS (
    SELECT
        moment,
        customer_id,
        ntile(4) OVER (PARTITION BY moment ORDER BY max(date_id), customer_id) AS r_score,
        ntile(4) OVER (PARTITION BY moment ORDER BY count(*), customer_id) AS f_score
    FROM fact_orders
    JOIN (VALUES ('from', DATE '2018-07-01'), ('to', DATE '2019-01-01')) AS dates (moment, as_of)
        ON date_id < as_of
    GROUP BY moment, customer_id
),
moves AS (
    SELECT
        max(segment) FILTER (moment = 'from') AS from_segment,
        max(segment) FILTER (moment = 'to') AS to_segment
    FROM quartiles
    JOIN segment_names USING (r_score, f_score)
    GROUP BY customer_id
)
SELECT *, count(*) AS customers FROM moves GROUP BY ALL
