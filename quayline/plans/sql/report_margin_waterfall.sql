WITH totals AS (
    SELECT [
        sum(gross),
        -sum(discount),
        -2.5 * count(DISTINCT order_id) - sum(0.5 * units + freight),
        -0.03 * sum(if(at_risk, net, 0))::DOUBLE,
        -sum(net) * if(sum(net) > 5e6, 0.05, if(sum(net) > 1e6, 0.03, 0.01))
    ] AS amounts
    FROM (SELECT *, bool_or(late) OVER (PARTITION BY order_id) AS at_risk FROM report_lines)
)
SELECT *, sum(amount) OVER (ORDER BY step_no) AS running_total
FROM (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['Gross Revenue', 'Discounts', 'Cost to Serve', 'SLA Penalties', 'Rebates'])
            AS bucket,
        unnest([coalesce(amount, 0) FOR amount IN amounts]) AS amount
    FROM totals
)
