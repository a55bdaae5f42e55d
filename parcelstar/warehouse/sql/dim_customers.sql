-- uses: stg_geolocation
SELECT c.* EXCLUDE (customer_zip_code_prefix), customer_zip_code_prefix AS zip_code, g.lat, g.lng
FROM raw_customers AS c
LEFT JOIN stg_geolocation AS g ON g.zip_code = c.customer_zip_code_prefix
