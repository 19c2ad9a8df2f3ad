WITH days AS (
    SELECT
        customer_id,
        order_date AS valid_from,
        struct_pack(
            customer_segment, customer_country, customer_state, customer_city, customer_zipcode,
            latitude, longitude
        ) AS profile
    FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY order_ts DESC, order_item_id DESC
    ) = 1
),
moves AS (
    SELECT * FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (
        PARTITION BY customer_id ORDER BY valid_from
    )
)
SELECT
    customer_id,
    (row_number() OVER by_day)::INT AS version,
    valid_from,
    lead(valid_from) OVER by_day - 1 AS valid_to,
    unnest(profile)
FROM moves
WINDOW by_day AS (PARTITION BY customer_id ORDER BY valid_from)
