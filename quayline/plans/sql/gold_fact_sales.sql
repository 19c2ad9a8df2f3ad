SELECT
    order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
    order_date_key,
    surrogate_key([order_country_key, order_state_key, order_city_key]) AS geo_key,
    surrogate_key([market_key, order_region_key, shipping_mode_key]) AS channel_key,
    discount_band_key,
    sales AS gross_sales,
    order_item_total AS net_sales,
    order_item_discount AS discount_amount,
    order_item_discount_rate AS discount_rate,
    order_profit_per_order AS profit,
    order_item_quantity::BIGINT AS quantity,
    order_item_product_price AS unit_price,
    order_status,
    'day1_initial' AS _batch_id
FROM lines
