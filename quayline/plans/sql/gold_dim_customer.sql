SELECT DISTINCT
    customer_id, customer_segment, customer_country, customer_state, customer_city,
    customer_zipcode, latitude, longitude,
    customer_country_key, customer_state_key, customer_city_key, customer_zipcode_key
FROM lines
