SELECT
    product_name,
    (rank() OVER (ORDER BY round(sum(net), 2) DESC))::INT AS sales_rank,
    sum(net)::DOUBLE AS net_sales,
    sum(earned)::DOUBLE AS profit,
    profit / nullif(net_sales, 0) AS gross_margin_ratio,
    2.5 * count(DISTINCT order_id) + sum(0.5 * units + freight)::DOUBLE AS cost_to_serve,
    profit - cost_to_serve AS commercial_margin,
    round(commercial_margin, 2) < 0 AS is_loss
FROM report_lines
GROUP BY product_name
QUALIFY sales_rank <= 10
