SELECT
    order_region_std AS region,
    count(*) FILTER (late) AS late_lines,
    avg(if(variance < 0, 0, variance)) FILTER (late) AS avg_late_days,
    avg(is_late_by_days) FILTER (late) AS avg_late_flag,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (variance >= 3) AS orders_3plus,
    orders_3plus / orders AS rate_3plus,
    max(if(variance < 0, 0, variance)) AS max_late_days
FROM lines
GROUP BY order_region_std
