WITH months AS (
    SELECT market AS own_market, unnest(generate_series(
        min(min(month_start)) OVER (), max(max(month_start)) OVER (), INTERVAL 1 MONTH
    ))::DATE AS own_month
    FROM dated
    GROUP BY market
)
SELECT
    own_market AS market,
    own_month AS month_start,
    coalesce(sum(net), 0)::DOUBLE AS net_sales,
    sum(earned) / nullif(net_sales, 0) AS gross_margin_ratio,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT late_order_id) / nullif(orders, 0) AS late_rate
FROM months LEFT JOIN dated
    ON dated.market IS NOT DISTINCT FROM own_market
    AND date_diff('month', dated.month_start, own_month) BETWEEN 0 AND 11
GROUP BY own_market, own_month
