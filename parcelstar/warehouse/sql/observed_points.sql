FROM raw_geolocations AS points (zip_code, lat, lng, city, state)
