WITH groups AS (
    SELECT
        CASE grouping(category_name, department_name, shipping_mode, order_region_std)
            WHEN 7 THEN 'Product Category' WHEN 11 THEN 'Product Department'
            WHEN 13 THEN 'Shipping Mode' WHEN 14 THEN 'Market Region' ELSE 'All'
        END AS axis,
        category_name, department_name, shipping_mode,
        order_region_std AS order_region,
        sum(net)::DOUBLE AS net_sales,
        sum(discount)::DOUBLE AS discount_amount,
        sum(discount) / nullif(sum(gross), 0) AS discount_rate,
        sum(earned) / nullif(sum(net), 0) AS gross_margin_ratio,
        (sum(earned - 0.5 * units - freight) - 2.5 * count(DISTINCT order_id))
            / nullif(sum(net), 0) AS commercial_margin_ratio,
        net_sales * CASE WHEN net_sales > 5e6 THEN 0.05 WHEN net_sales > 1e6 THEN 0.03 ELSE 0.01 END
            AS rebate,
        round(sum(discount), 2) AS given
    FROM report_lines
    GROUP BY GROUPING SETS (
        category_name, department_name, shipping_mode, order_region_std,
        (category_name, department_name, shipping_mode, order_region_std)
    )
)
SELECT
    * EXCLUDE (given),
    (rank() OVER (PARTITION BY axis ORDER BY given DESC))::INT AS position,
    (dense_rank() OVER (
        PARTITION BY axis, department_name, shipping_mode, order_region ORDER BY given DESC
    ))::INT AS category_rank,
    category_rank <= 20 AS within_cap
FROM groups
