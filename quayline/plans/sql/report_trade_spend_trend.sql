SELECT
    year_month,
    sum(discount)::DOUBLE AS discount_amount,
    sum(net)::DOUBLE AS net_sales,
    net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS rebate,
    discount_amount + rebate AS trade_spend,
    avg(sum(discount)::DOUBLE) OVER () AS mean_discount_amount
FROM report_lines
WHERE order_ts IS NOT NULL
GROUP BY year_month
