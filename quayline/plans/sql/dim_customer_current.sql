SELECT
    customer_id,
    order_item_id AS source_order_item_id,
    customer_segment, customer_country, customer_state, customer_city, customer_zipcode,
    latitude, longitude,
    count(DISTINCT (
        customer_segment, customer_country, customer_state, customer_city, customer_zipcode,
        latitude, longitude
    )) OVER (PARTITION BY customer_id) AS profiles
FROM lines
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_ts DESC NULLS LAST, order_item_id DESC
) = 1
