SELECT
    if(grouping(market) = 0, 'market', 'total') AS level,
    market,
    sum(discount)::DOUBLE AS discount_amount,
    sum(net)::DOUBLE AS net_sales,
    discount_amount / nullif(sum(gross), 0) AS discount_rate,
    avg(order_item_discount_rate) AS avg_line_rate,
    net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS rebate,
    CASE
        WHEN round(discount_rate, 6) >= 0.125 THEN 'red'
        WHEN round(discount_rate, 6) >= 0.10 THEN 'amber'
        WHEN discount_rate IS NOT NULL THEN 'ok'
    END AS status
FROM report_lines
GROUP BY ROLLUP (market)
