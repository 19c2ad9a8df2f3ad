SELECT
    category_name,
    (dense_rank() OVER most_given)::INT AS discount_rank,
    discount_rank <= 20 AS within_cap,
    sum(discount)::DOUBLE AS discount_amount,
    sum(net)::DOUBLE AS net_sales,
    discount_amount / nullif(sum(gross), 0) AS discount_rate,
    sum(earned) / nullif(net_sales, 0) AS gross_margin_ratio,
    net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS rebate
FROM report_lines
GROUP BY category_name
WINDOW most_given AS (ORDER BY round(sum(discount), 2) DESC)
QUALIFY within_cap OR rank() OVER most_given <= 25
