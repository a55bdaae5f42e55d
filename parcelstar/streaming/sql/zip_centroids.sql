-- uses: observed_points
SELECT zip_code, count(*) AS points, favg(lat) AS lat, favg(lng) AS lng
FROM observed_points
GROUP BY ALL
