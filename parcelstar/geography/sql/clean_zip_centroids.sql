-- uses: observed_points
WITH located AS (
    SELECT
        *,
        median(lat) OVER (PARTITION BY zip_code) AS median_lat,
        median(lng) OVER (PARTITION BY zip_code) AS median_lng
    FROM observed_points
    WHERE zip_code IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
),
measured AS (
    SELECT
        *,
        2 * 6371 * asin(sqrt(
            sin(radians(lat - median_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(median_lat)) * sin(radians(lng - median_lng) / 2) ** 2
        )) AS km
    FROM located
)
SELECT
    zip_code,
    count(*) AS points,
    median_lat,
    median_lng,
    count(*) FILTER (km > 50) AS stray_points,
    favg(lat) FILTER (km <= 50) AS lat,
    favg(lng) FILTER (km <= 50) AS lng
FROM measured
GROUP BY ALL
