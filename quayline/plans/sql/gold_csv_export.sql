SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT
        order_item_id, order_id, customer_id, order_date_key, ship_date_key,
        surrogate_key([market_key, order_region_key, shipping_mode_key]) AS channel_key,
        variance AS shipping_days_variance,
        delivery_status, order_zipcode
    FROM lines
)
