SELECT
    order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
    order_date_key, ship_date_key,
    sales AS gross_sales,
    order_item_total AS net_sales,
    order_item_discount AS discount_amount,
    order_item_discount_rate AS discount_rate,
    order_profit_per_order AS profit,
    order_item_quantity AS quantity,
    order_item_product_price AS unit_price,
    days_for_shipping_real, days_for_shipment_scheduled, late_delivery_risk, is_late_by_days,
    delivery_status, shipping_mode, order_status, market, order_region, order_country,
    order_state, order_city, order_zipcode,
    'day1_initial' AS _batch_id
FROM lines
