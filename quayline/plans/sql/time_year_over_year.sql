WITH counted AS (
    SELECT
        category_name, order_id, net,
        unnest([month_start, (month_start + INTERVAL 1 YEAR)::DATE]) AS month_start,
        unnest([true, false]) AS is_current
    FROM dated
)
SELECT
    category_name,
    month_start,
    sum(if(is_current, net, 0))::DOUBLE AS net_sales,
    (sum(net) FILTER (NOT is_current))::DOUBLE AS net_sales_last_year,
    (net_sales - net_sales_last_year) / nullif(net_sales_last_year, 0) AS net_sales_yoy,
    count(DISTINCT order_id) FILTER (is_current) AS orders,
    nullif(count(DISTINCT order_id) FILTER (NOT is_current), 0) AS orders_last_year,
    (orders - orders_last_year) / orders_last_year AS orders_yoy
FROM counted
WHERE month_start <= (SELECT max(month_start) FROM dated)
GROUP BY category_name, month_start
