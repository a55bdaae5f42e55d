FROM raw_sellers AS staged (seller_id, zip_code, city, state)
