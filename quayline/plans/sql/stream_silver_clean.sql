SELECT DISTINCT
    change_id, order_item_id, order_ts, ship_ts,
    order_item_total AS net_sales,
    is_late_by_days, order_region_std, order_country_clean, order_city_clean,
    contains(concat(order_country_clean, order_city_clean), chr(65533)) AS still_corrupt
FROM corrected
WHERE change_id IS NOT NULL
