WITH best AS (
    SELECT category_name AS best_name FROM report_lines
    GROUP BY category_name
    QUALIFY rank() OVER (ORDER BY round(sum(net), 2) DESC) <= 10
)
SELECT
    axis,
    member,
    sum(net)::DOUBLE AS net_sales,
    sum(earned) / nullif(net_sales, 0) AS gross_margin_ratio,
    (sum(earned - 0.5 * units - freight) - 2.5 * count(DISTINCT order_id)) / nullif(net_sales, 0)
        AS commercial_margin_ratio
FROM axis_lines SEMI JOIN best ON category_name IS NOT DISTINCT FROM best_name
GROUP BY axis, member
