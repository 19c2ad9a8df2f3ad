SELECT
    count(*) AS bronze_rows,
    count(*) AS silver_rows,
    count(DISTINCT order_item_id) AS distinct_order_item_id,
    count(*) - count(order_item_id) AS null_order_item_id,
    count(*) - count(order_id) AS null_order_id,
    count(*) - count(customer_id) AS null_customer_id,
    count(*) - count(product_card_id) AS null_product_card_id,
    count(*) - count(order_zipcode) AS null_order_zipcode,
    count(*) - count(order_ts) AS order_ts_nulls,
    count(*) - count(ship_ts) AS ship_ts_nulls,
    count(*) FILTER (order_region <> order_region_std) AS order_region_corrected,
    count(*) FILTER (market <> market_std) AS market_corrected,
    count(*) FILTER (shipping_mode <> shipping_mode_std) AS shipping_mode_corrected,
    count(*) FILTER (contains(order_country, chr(65533))) AS bad_order_country,
    count(*) FILTER (contains(order_city, chr(65533))) AS bad_order_city,
    count(*) FILTER (contains(order_country_clean, chr(65533))) AS bad_order_country_after,
    count(*) FILTER (contains(order_city_clean, chr(65533))) AS bad_order_city_after,
    count(*) FILTER (contains(customer_country_clean, chr(65533))) AS bad_customer_country_after,
    count(*) FILTER (contains(customer_city_clean, chr(65533))) AS bad_customer_city_after
FROM corrected
WHERE change_id IS NULL
