SELECT
    order_item_id,
    order_region_std, market_std, shipping_mode_std,
    order_country_std, order_state_std, order_city_std, order_zipcode_std,
    customer_country_std, customer_state_std, customer_city_std, customer_zipcode_std,
    order_region_key, market_key, shipping_mode_key,
    order_country_key, order_state_key, order_city_key, order_zipcode_key,
    customer_country_key, customer_state_key, customer_city_key, customer_zipcode_key
FROM lines
