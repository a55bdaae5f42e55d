-- uses: observed_points
WITH cities AS (
    SELECT zip_code, trim(lower(strip_accents(city)), ' ') AS name, count(*) AS votes
    FROM observed_points
    WHERE name <> ''
    GROUP BY ALL
),
states AS (
    SELECT zip_code, upper(trim(state, ' ')) AS name, count(*) AS votes
    FROM observed_points
    WHERE name <> ''
    GROUP BY ALL
)
SELECT
    zip_code,
    (SELECT first(name ORDER BY votes DESC, name) FROM cities WHERE zip_code = z.zip_code) AS city,
    (SELECT first(name ORDER BY votes DESC, name) FROM states WHERE zip_code = z.zip_code) AS state,
    (SELECT coalesce(max(votes), 0) FROM cities WHERE zip_code = z.zip_code) AS city_votes,
    (SELECT count(*) FROM cities WHERE zip_code = z.zip_code) AS city_names
FROM (SELECT DISTINCT zip_code FROM observed_points WHERE zip_code IS NOT NULL) AS z
