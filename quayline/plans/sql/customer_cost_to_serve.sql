SELECT
    customer_id,
    sum(net)::DOUBLE AS net_sales,
    sum(earned)::DOUBLE AS profit,
    2.5 * count(DISTINCT order_id) + 0.5 * sum(units)::DOUBLE AS handling_cost,
    sum(freight)::DOUBLE AS freight_cost,
    handling_cost + freight_cost AS cost_to_serve,
    cost_to_serve / nullif(net_sales, 0) AS cost_ratio,
    profit - cost_to_serve AS commercial_margin,
    0.03 * sum(if(at_risk, net, 0))::DOUBLE AS sla_penalty,
    net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS rebate,
    commercial_margin - sla_penalty - rebate AS true_net_profit
FROM (SELECT *, bool_or(late) OVER (PARTITION BY customer_id, order_id) AS at_risk FROM lines)
GROUP BY customer_id
