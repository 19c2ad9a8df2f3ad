SELECT
    order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
    order_date_key, ship_date_key,
    surrogate_key([order_country_key, order_state_key, order_city_key]) AS geo_key,
    surrogate_key([market_key, order_region_key, shipping_mode_key]) AS channel_key,
    days_for_shipping_real::BIGINT AS days_for_shipping_real,
    days_for_shipment_scheduled::BIGINT AS days_for_shipment_scheduled,
    variance AS shipping_days_variance,
    late_delivery_risk::BIGINT AS late_delivery_risk,
    is_late_by_days::BIGINT AS is_late_by_days,
    delivery_status, shipping_mode, order_status, order_zipcode,
    'day1_initial' AS _batch_id
FROM lines
