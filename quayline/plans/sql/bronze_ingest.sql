SELECT
    file_name,
    line_no,
    outcome,
    max(whole) FILTER (name = 'order_item_id') AS order_item_id,
    max(whole) FILTER (name = 'order_id') AS order_id,
    max(whole) FILTER (name = 'customer_id') AS customer_id,
    max(text) FILTER (name = 'order_date_dateorders') AS order_date_dateorders,
    max(amount) FILTER (name = 'sales') AS sales,
    max(amount) FILTER (name = 'order_item_total') AS order_item_total,
    max(try_cast(whole AS INT)) FILTER (name = 'order_item_quantity') AS order_item_quantity,
    max(try_cast(whole AS INT)) FILTER (name = 'days_for_shipping_real') AS days_for_shipping_real,
    max(text) FILTER (name = 'order_region') AS order_region,
    max(text) FILTER (name = 'order_city') AS order_city,
    max(text) FILTER (name = 'order_zipcode') AS order_zipcode,
    max(text) FILTER (name = 'product_name') AS product_name
FROM delivered LEFT JOIN loaded_fields USING (file_name, line_no)
GROUP BY file_name, line_no, outcome
