-- uses: shipments, stg_geolocation
SELECT
    seller_state,
    customer_state,
    count(*) AS shipments,
    count(*) FILTER (is_late_delivery) AS late_shipments,
    sum(freight)::DOUBLE AS freight,
    avg(actual_delivery_days) AS mean_delivery_days,
    round(avg(2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    ))), 1) AS mean_km
FROM shipments
JOIN raw_customers USING (customer_id)
JOIN raw_sellers USING (seller_id)
LEFT JOIN stg_geolocation AS a ON a.zip_code = seller_zip_code_prefix
LEFT JOIN stg_geolocation AS b ON b.zip_code = customer_zip_code_prefix
GROUP BY ALL
