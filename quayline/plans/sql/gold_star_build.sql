WITH members AS (
    SELECT unnest(['fact_sales', 'fact_fulfilment']) AS table_name, order_item_id::VARCHAR AS key
    FROM lines
    UNION ALL SELECT 'dim_date', date::VARCHAR FROM calendar
    UNION ALL SELECT 'dim_discount_band', unnest(range(6))::VARCHAR
    UNION ALL SELECT 'dim_customer', customer_id::VARCHAR FROM lines
    GROUP BY customer_id, customer_segment, customer_country, customer_state, customer_city,
        customer_zipcode, latitude, longitude
    UNION ALL SELECT 'dim_product', product_card_id::VARCHAR FROM lines
    GROUP BY product_card_id, product_name, product_category_id, category_id, department_id,
        product_price, product_description, product_status
    UNION ALL SELECT 'dim_category', category_id::VARCHAR FROM lines
    WHERE category_id IS NOT NULL GROUP BY category_id, category_name
    UNION ALL SELECT 'dim_department', department_id::VARCHAR FROM lines
    WHERE department_id IS NOT NULL GROUP BY department_id, department_name
    UNION ALL
    SELECT 'dim_geo', first(concat(order_country_key, '|', order_state_key, '|', order_city_key))
    FROM lines GROUP BY order_country, order_state, order_city
    UNION ALL
    SELECT 'dim_channel', first(concat(market_key, '|', order_region_key, '|', shipping_mode_key))
    FROM lines GROUP BY market, order_region, shipping_mode
)
SELECT
    table_name,
    count(*) AS row_count,
    count(DISTINCT key) AS distinct_keys,
    if(row_count = distinct_keys, 'PASS', 'FAIL') AS status
FROM members
GROUP BY table_name
