WITH markets AS (
    SELECT
        market,
        moq_threshold,
        sum(net)::DOUBLE AS net_sales,
        sum(freight)::DOUBLE AS base_freight,
        25.0::DOUBLE * count(*) FILTER (moq_threshold > 0 AND units < moq_threshold) AS moq_penalty,
        2.5 * count(DISTINCT order_id) + 0.5 * sum(units) AS handling,
        sum(earned - if(at_risk, 0.03 * net, 0)) AS profit_after_penalty
    FROM (
        SELECT
            market, order_id, net, earned, units, freight,
            bool_or(late) OVER (PARTITION BY market, order_id) AS at_risk,
            unnest(range(0, 101, 5))::INT AS moq_threshold
        FROM lines
    )
    GROUP BY market, moq_threshold
),
surcharged AS (SELECT *, unnest(range(0, 51, 5))::INT AS surcharge_pct FROM markets)
SELECT
    market, surcharge_pct, moq_threshold, shift_bp,
    base_freight * (1 + surcharge_pct / 100) AS freight_cost,
    moq_penalty,
    freight_cost + moq_penalty + handling AS cost_to_serve,
    net_sales * (if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) + shift_bp / 10000)
        AS rebate,
    profit_after_penalty - cost_to_serve - rebate AS true_net_profit
FROM (SELECT *, unnest(range(0, 501, 50))::INT AS shift_bp FROM surcharged)
