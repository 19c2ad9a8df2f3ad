WITH days AS (
    SELECT unnest(generate_series(
        make_date(min(order_year), 1, 1), make_date(max(order_year), 12, 31), INTERVAL 1 DAY
    ))::DATE AS order_date
    FROM dated
),
periods AS (
    SELECT
        order_date,
        unnest(['year', 'quarter', 'month', 'day']) AS level,
        unnest([
            strftime(order_date, '%Y'),
            'Qtr ' || quarter(order_date),
            monthname(order_date),
            day(order_date)::VARCHAR
        ]) AS label
    FROM days
)
SELECT
    level,
    date_trunc(level, order_date)::DATE AS period_start,
    label,
    coalesce(sum(net), 0)::DOUBLE AS net_sales,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS active_customers
FROM periods LEFT JOIN dated USING (order_date)
GROUP BY ALL
