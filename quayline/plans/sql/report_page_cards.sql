WITH totals AS (
    SELECT
        if(count(DISTINCT market) = 1, min(market), 'All Markets') AS market_title,
        sum(gross)::DOUBLE AS gross_sales,
        sum(net)::DOUBLE AS net_sales,
        sum(discount)::DOUBLE AS discount_amount,
        sum(earned)::DOUBLE AS profit,
        count(DISTINCT order_id)::DOUBLE AS orders,
        count(DISTINCT late_order_id) / orders AS late_rate,
        sum(if(at_risk, net, 0))::DOUBLE AS revenue_at_risk,
        0.03 * revenue_at_risk AS sla_penalty,
        sum(freight)::DOUBLE AS freight_cost,
        2.5 * orders + 0.5 * sum(units) AS handling_cost,
        0::DOUBLE AS moq_penalty,
        freight_cost + handling_cost AS cost_to_serve,
        net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS rebate,
        profit - cost_to_serve - sla_penalty - rebate AS true_net_profit,
        discount_amount / nullif(gross_sales, 0) AS discount_rate,
        profit / nullif(net_sales, 0) AS gross_margin_ratio,
        cost_to_serve / nullif(net_sales, 0) AS cost_ratio,
        gross_margin_ratio - cost_ratio AS commercial_margin_ratio,
        avg(days_for_shipping_real) AS avg_real_days,
        avg(variance) AS avg_variance
    FROM (SELECT *, bool_or(late) OVER (PARTITION BY order_id) AS at_risk FROM report_lines)
),
layout (page, cards) AS (VALUES
    ('executive', 'gross_sales net_sales revenue_at_risk true_net_profit commercial_margin_ratio'),
    ('revenue', 'net_sales profit gross_margin_ratio commercial_margin_ratio'),
    ('profitability', 'cost_to_serve freight_cost cost_ratio handling_cost'),
    ('pricing', 'discount_rate net_sales discount_amount gross_margin_ratio'),
    ('leakage', 'net_sales rebate discount_amount'),
    ('operations', 'late_rate revenue_at_risk avg_real_days orders sla_penalty'),
    ('operations_detail', 'avg_variance orders late_rate moq_penalty freight_cost')
)
SELECT
    market_title,
    page,
    card,
    value,
    CASE
        WHEN value IS NULL THEN NULL
        WHEN card = 'late_rate' THEN if(value >= 0.60, 'red', if(value >= 0.45, 'amber', 'ok'))
        WHEN card = 'discount_rate'
            THEN if(round(value, 6) >= 0.125, 'red', if(round(value, 6) >= 0.10, 'amber', 'ok'))
        WHEN card = 'cost_ratio'
            THEN if(round(value, 6) > 0.12, 'red', if(round(value, 6) >= 0.09, 'amber', 'ok'))
        WHEN card = 'profit' OR card LIKE '%margin_ratio' THEN if(value < 0, 'red', 'ok')
        WHEN card = 'true_net_profit' THEN if(value < 0, 'red', 'amber')
        WHEN card IN ('revenue_at_risk', 'moq_penalty', 'avg_variance')
            THEN if(value > 0, 'red', 'ok')
    END AS status
FROM totals UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(* EXCLUDE (market_title))))
JOIN (SELECT page, unnest(split(cards, ' ')) AS card FROM layout) USING (card)
