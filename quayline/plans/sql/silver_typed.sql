SELECT
    order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
    order_date_dateorders AS order_ts_raw,
    shipping_date_dateorders AS ship_ts_raw,
    order_ts, ship_ts, order_date, ship_date,
    sales AS gross_sales,
    order_item_total AS net_sales,
    order_item_discount AS discount_amount,
    order_item_discount_rate AS discount_rate,
    order_profit_per_order AS profit,
    order_item_quantity AS quantity,
    order_item_product_price AS unit_price,
    product_price AS catalog_price,
    days_for_shipping_real, days_for_shipment_scheduled, late_delivery_risk, delivery_status,
    shipping_mode, order_status, market, order_region, order_country, order_state, order_city,
    order_zipcode, customer_segment, customer_country, customer_state, customer_city,
    customer_zipcode, latitude, longitude, product_name, product_category_id, product_description,
    product_status::BIGINT AS product_status,
    is_late_by_days,
    'day1_initial' AS _batch_id
FROM lines
