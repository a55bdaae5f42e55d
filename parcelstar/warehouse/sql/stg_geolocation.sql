-- uses: observed_points
SELECT zip_code, favg(lat) AS lat, favg(lng) AS lng, min(city) AS city, min(state) AS state
FROM observed_points
GROUP BY ALL
