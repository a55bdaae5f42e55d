FROM raw_customers AS staged (customer_id, customer_unique_id, zip_code, city, state)
