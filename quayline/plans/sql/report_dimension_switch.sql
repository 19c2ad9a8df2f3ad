SELECT
    *,
    avg(discount_rate) OVER (PARTITION BY axis) AS mean_discount_rate,
    avg(gross_margin_ratio) OVER (PARTITION BY axis) AS mean_gross_margin_ratio
FROM (
    SELECT
        axis,
        member,
        sum(net)::DOUBLE AS net_sales,
        sum(earned)::DOUBLE AS profit,
        profit - 2.5 * count(DISTINCT order_id) - sum(0.5 * units + freight) AS commercial_margin,
        sum(discount)::DOUBLE / nullif(sum(gross), 0) AS discount_rate,
        profit / nullif(net_sales, 0) AS gross_margin_ratio
    FROM axis_lines
    GROUP BY axis, member
)
