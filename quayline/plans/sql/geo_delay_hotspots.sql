WITH placed AS (
    SELECT
        *,
        order_country_clean AS country,
        order_city_clean AS city,
        bool_or(late) OVER (PARTITION BY order_country_clean, order_city_clean, order_id) AS at_risk
    FROM corrected
    WHERE change_id IS NULL
)
SELECT
    country,
    city,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT late_order_id) AS late_orders,
    late_orders / orders AS late_rate,
    sum(if(at_risk, net, 0))::DOUBLE AS revenue_at_risk,
    rank() OVER (PARTITION BY country ORDER BY late_orders DESC) AS country_rank
FROM placed
GROUP BY country, city
