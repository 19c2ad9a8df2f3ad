WITH customers AS (
    SELECT
        sum(net) AS sold,
        2.5 * count(DISTINCT order_id) + sum(0.5 * units + freight) AS cost,
        sum(earned - if(at_risk, 0.03 * net, 0)) - cost
            - sold * if(sold > 5e6, 0.05, if(sold > 1e6, 0.03, 0.01)) AS kept
    FROM (SELECT *, bool_or(late) OVER (PARTITION BY customer_id, order_id) AS at_risk FROM lines)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    decile::INT AS decile,
    count(*) AS customers,
    count(*) FILTER (kept < 0) AS loss_makers,
    sum(sold)::DOUBLE AS net_sales,
    sum(cost)::DOUBLE AS cost_to_serve,
    sum(kept)::DOUBLE AS true_net_profit,
    sum(sum(kept)::DOUBLE) OVER (ORDER BY decile) / nullif(sum(sum(kept)) OVER (), 0)
        AS cumulative_profit_share
FROM (
    SELECT *, (rank() OVER (ORDER BY kept DESC) - 1) * 10 // count(*) OVER () + 1 AS decile
    FROM customers
)
GROUP BY decile
