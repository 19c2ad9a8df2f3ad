SELECT DISTINCT
    surrogate_key([order_country_key, order_state_key, order_city_key]) AS geo_key,
    order_country AS country,
    order_state AS state,
    order_city AS city
FROM lines
