WITH accounts AS (
    SELECT customer_id, order_year, customer_segment, round(sum(net), 2) AS spend
    FROM purchases
    GROUP BY ALL
),
rates AS (
    SELECT customer_id, order_year, customer_segment, rebate_pct
    FROM accounts JOIN contract_terms USING (customer_segment)
    WHERE spend >= annual_spend_min_usd AND spend < annual_spend_max_usd
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_year, customer_segment
        ORDER BY annual_spend_min_usd DESC, tier_label
    ) = 1
)
SELECT
    order_year,
    market,
    sum(net)::DOUBLE AS net_sales,
    (2.5 * count(DISTINCT order_id) + sum(units * (0.5 + tariff.base)))::DOUBLE AS cost_to_serve,
    0.02 * sum(if(
        ship_ts IS NULL OR canceled, 0, net * greatest(days_for_shipping_real - sla_days - 1, 0)
    ))::DOUBLE AS sla_penalty,
    sum(net * coalesce(rebate_pct, 0)) AS rebate,
    sum(earned) - cost_to_serve - sla_penalty - rebate AS true_net_profit
FROM dated LEFT JOIN rates USING (customer_id, order_year, customer_segment)
GROUP BY order_year, market
