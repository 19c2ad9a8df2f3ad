WITH customers AS (
    SELECT
        ['year_market', 'year', NULL, 'total'][grouping(order_year, market) + 1] AS level,
        order_year,
        market,
        list(DISTINCT order_id) AS order_ids
    FROM lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, ROLLUP (order_year, market)
)
SELECT
    level,
    order_year,
    market,
    count(*) AS active_customers,
    list_unique(flatten(list(order_ids)))::BIGINT AS orders,
    count(*) FILTER (len(order_ids) >= 2) AS repeat_customers,
    repeat_customers / active_customers AS repeat_rate,
    orders / active_customers AS orders_per_customer
FROM customers
GROUP BY level, order_year, market
