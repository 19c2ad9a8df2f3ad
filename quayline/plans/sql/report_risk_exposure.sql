WITH sliced AS (
    SELECT *, unnest(['market', 'category']) AS axis, unnest([market, category_name]) AS member
    FROM report_lines
)
SELECT
    axis,
    member,
    sum(net)::DOUBLE AS net_sales,
    count(DISTINCT late_order_id) / count(DISTINCT order_id) AS late_rate,
    sum(if(at_risk, net, 0))::DOUBLE AS revenue_at_risk,
    0.03 * revenue_at_risk AS sla_penalty,
    net_sales * late_rate AS prorated_risk,
    if(late_rate >= 0.60, 'red', if(late_rate >= 0.45, 'amber', 'ok')) AS status
FROM (SELECT *, bool_or(late) OVER (PARTITION BY axis, member, order_id) AS at_risk FROM sliced)
GROUP BY axis, member
