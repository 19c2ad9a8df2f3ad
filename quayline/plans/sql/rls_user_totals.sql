WITH compared AS (
    SELECT lower(rtrim(market, ' ')) AS granted, order_id, late_order_id, customer_id, net
    FROM lines
),
seen AS (
    SELECT 'MarketManager' AS user_role, email AS user_email, compared.*
    FROM rights LEFT JOIN compared ON compared.granted = rights.granted
    WHERE email IS NOT NULL
    UNION ALL
    SELECT 'Executive', NULL, * FROM compared
)
SELECT
    user_role,
    user_email,
    count(DISTINCT granted) AS markets,
    count(order_id) AS lines,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(net), 0)::DOUBLE AS net_sales,
    count(DISTINCT late_order_id) / nullif(orders, 0) AS late_rate
FROM seen
GROUP BY user_role, user_email
