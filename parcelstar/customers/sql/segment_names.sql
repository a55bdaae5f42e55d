-- The segment of every pair of scores. Each list runs over the frequency scores 1 to 4.
SELECT r_score, generate_subscripts(names, 1) AS f_score, unnest(names) AS segment
FROM (VALUES
    (1, ['Lost', 'Lost', 'Lost', 'Lost']),
    (2, ['At Risk', 'At Risk', 'At Risk', 'At Risk']),
    (3, ['New Customers', 'Loyal', 'Loyal', 'Loyal']),
    (4, ['New Customers', 'Loyal', 'Champions', 'Champions'])
) AS grid (r_score, names)
