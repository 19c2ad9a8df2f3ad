WITH levelled AS (
    SELECT
        * REPLACE (
            unnest([market, market, NULL]) AS market,
            unnest([shipping_mode, NULL, NULL]) AS shipping_mode
        ),
        unnest(['mode', 'market', 'total']) AS level
    FROM report_lines
),
marked AS (
    SELECT *, bool_or(late) OVER (PARTITION BY level, market, shipping_mode, order_id) AS at_risk
    FROM levelled
)
SELECT
    level,
    market,
    shipping_mode,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT late_order_id) / orders AS late_rate,
    sum(net)::DOUBLE AS net_sales,
    sum(if(at_risk, net, 0))::DOUBLE AS revenue_at_risk,
    0.03 * revenue_at_risk AS sla_penalty,
    sum(freight)::DOUBLE AS freight_cost,
    avg(variance) AS avg_variance,
    if(late_rate >= 0.60, 'red', if(late_rate >= 0.50, 'amber', 'ok')) AS status
FROM marked
GROUP BY level, market, shipping_mode
