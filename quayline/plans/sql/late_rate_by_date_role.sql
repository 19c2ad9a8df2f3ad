WITH roles AS (
    SELECT
        order_id,
        late_order_id,
        unnest([true, false]) AS by_order,
        unnest([year_month, strftime(ship_ts, '%Y-%m')]) AS year_month
    FROM lines
)
SELECT
    year_month,
    count(DISTINCT order_id) FILTER (by_order) AS orders_by_order_date,
    count(DISTINCT order_id) FILTER (NOT by_order) AS orders_by_ship_date,
    count(DISTINCT late_order_id) FILTER (by_order) / nullif(orders_by_order_date, 0)
        AS late_rate_by_order_date,
    count(DISTINCT late_order_id) FILTER (NOT by_order) / nullif(orders_by_ship_date, 0)
        AS late_rate_by_ship_date
FROM roles
WHERE year_month IS NOT NULL
GROUP BY year_month
