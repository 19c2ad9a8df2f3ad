WITH days AS (
    SELECT market AS own_market, unnest(generate_series(
        min(min(order_date)) OVER (), max(max(order_date)) OVER (), INTERVAL 1 DAY
    ))::DATE AS day
    FROM dated
    GROUP BY market
),
covered AS (
    SELECT own_market, day, order_date, order_id, customer_id, net,
        month(order_date) = month(day) AS in_month
    FROM days LEFT JOIN dated
        ON market IS NOT DISTINCT FROM own_market AND order_year = year(day) AND order_date <= day
)
SELECT
    own_market AS market,
    day AS order_date,
    sum(if(covered.order_date = day, net, 0))::DOUBLE AS net_sales,
    sum(if(in_month, net, 0))::DOUBLE AS net_sales_mtd,
    coalesce(sum(net), 0)::DOUBLE AS net_sales_ytd,
    count(DISTINCT order_id) FILTER (in_month) AS orders_mtd,
    count(DISTINCT order_id) AS orders_ytd,
    count(DISTINCT customer_id) FILTER (in_month) AS customers_mtd,
    count(DISTINCT customer_id) AS customers_ytd
FROM covered
GROUP BY own_market, day
