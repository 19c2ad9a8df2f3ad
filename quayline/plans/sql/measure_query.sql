WITH manager AS (
    SELECT email FROM rights
    WHERE email IS NOT NULL AND granted IS NOT NULL
    GROUP BY email
    ORDER BY count(*) DESC, email
    LIMIT 1
),
seen AS (
    SELECT * FROM dated
    WHERE NOT canceled
        AND lower(rtrim(market, ' ')) IN (SELECT granted FROM rights JOIN manager USING (email))
),
to_date AS (
    SELECT
        market, order_id, late_order_id, customer_id, net, earned, units, freight, late,
        unnest(generate_series(
            month_start,
            least(make_date(order_year, 12, 1), (SELECT max(month_start) FROM seen)),
            INTERVAL 1 MONTH
        ))::DATE AS period_start
    FROM seen
)
SELECT
    market,
    period_start,
    sum(net)::DOUBLE AS net_sales,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT late_order_id) / orders AS late_rate,
    sum(earned - 0.5 * units - 1.1 * freight - if(at_risk, 0.03 * net, 0)) - 2.5 * orders
        - net_sales * if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) AS true_net_profit
FROM (
    SELECT *, bool_or(late) OVER (PARTITION BY market, period_start, order_id) AS at_risk
    FROM to_date
)
GROUP BY market, period_start
