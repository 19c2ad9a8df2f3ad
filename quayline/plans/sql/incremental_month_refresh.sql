WITH states AS (
    SELECT DISTINCT *, false AS is_after FROM lines
    UNION ALL
    SELECT *, true FROM newest_lines
)
SELECT
    year_month,
    market,
    count(*) FILTER (NOT is_after) AS lines_before,
    count(*) FILTER (is_after) AS lines_after,
    sum(if(is_after, 0, net))::DOUBLE AS net_sales_before,
    sum(if(is_after, net, 0))::DOUBLE AS net_sales_after,
    count(DISTINCT late_order_id) FILTER (NOT is_after) AS late_orders_before,
    count(DISTINCT late_order_id) FILTER (is_after) AS late_orders_after,
    bool_or(order_item_id IN (SELECT order_item_id FROM order_line_feed)) AS touched
FROM states
GROUP BY year_month, market
