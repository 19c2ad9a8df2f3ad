SELECT
    count(*) AS total_lines,
    count(DISTINCT order_item_id) AS distinct_order_item_id,
    count(*) - count(order_item_id) AS null_order_item_id,
    count(*) - count(order_id) AS null_order_id,
    count(*) - count(customer_id) AS null_customer_id,
    count(*) - count(product_card_id) AS null_product_card_id,
    count(*) - count(order_ts) AS null_order_date_key,
    count(*) - count(ship_ts) AS null_ship_date_key,
    min(order_item_discount_rate) AS min_discount_rate,
    max(order_item_discount_rate) AS max_discount_rate,
    min(order_item_total) AS min_net_sales,
    min(sales) AS min_gross_sales,
    min(order_profit_per_order) AS min_profit,
    min(variance) AS min_variance,
    max(variance) AS max_variance,
    count(*) FILTER (variance > 0) AS late_lines
FROM lines
