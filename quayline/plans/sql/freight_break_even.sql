SELECT
    category_name,
    sum(freight)::DOUBLE AS base_freight,
    sum(earned - freight - 0.5 * units - if(at_risk, 0.03 * net, 0))::DOUBLE
        - 2.5 * count(DISTINCT order_id)
        - sum(net) * if(sum(net) > 5e6, 0.05, if(sum(net) > 1e6, 0.03, 0.01)) AS true_net_profit,
    true_net_profit / nullif(base_freight, 0) AS break_even_surcharge,
    round(true_net_profit - base_freight / 2, 2) >= 0 AS survives_max_surcharge
FROM (SELECT *, bool_or(late) OVER (PARTITION BY category_name, order_id) AS at_risk FROM lines)
GROUP BY category_name
