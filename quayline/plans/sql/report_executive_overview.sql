WITH levelled AS (
    SELECT * REPLACE (unnest([market, NULL]) AS market), unnest(['market', 'total']) AS level
    FROM report_lines
),
marked AS (
    SELECT *, bool_or(late) OVER (PARTITION BY level, market, order_id) AS at_risk FROM levelled
)
SELECT
    level,
    market,
    sum(gross)::DOUBLE AS gross_sales,
    sum(net)::DOUBLE AS net_sales,
    2.5 * count(DISTINCT order_id) + sum(0.5 * units + freight)::DOUBLE AS cost_to_serve,
    sum(earned) - cost_to_serve AS commercial_margin,
    commercial_margin / nullif(net_sales, 0) AS commercial_margin_ratio,
    sum(if(at_risk, net, 0))::DOUBLE AS revenue_at_risk,
    0.03 * revenue_at_risk AS sla_penalty,
    net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS rebate,
    commercial_margin - sla_penalty - rebate AS true_net_profit
FROM marked
GROUP BY level, market
