SELECT
    category_name,
    count(DISTINCT order_id) AS orders,
    sum(net)::DOUBLE AS net_sales,
    avg(sum(net)::DOUBLE) OVER () AS mean_net_sales,
    net_sales / orders AS avg_order_value,
    sum(discount)::DOUBLE / nullif(sum(gross), 0) AS discount_rate,
    sum(earned) / nullif(net_sales, 0) AS gross_margin_ratio,
    2.5 * orders + 0.5 * sum(units)::DOUBLE AS handling_cost,
    sum(freight)::DOUBLE AS freight_cost,
    (handling_cost + freight_cost) / nullif(net_sales, 0) AS cost_ratio,
    sum(earned) - handling_cost - freight_cost AS commercial_margin,
    CASE
        WHEN round(cost_ratio, 6) > 0.12 THEN 'red'
        WHEN round(cost_ratio, 6) >= 0.09 THEN 'amber'
        WHEN cost_ratio IS NOT NULL THEN 'ok'
    END AS cost_status
FROM report_lines
GROUP BY category_name
