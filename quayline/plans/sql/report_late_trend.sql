SELECT
    *,
    avg(late_rate) OVER () AS mean_late_rate,
    if(late_rate >= 0.60, 'red', if(late_rate >= 0.45, 'amber', 'ok')) AS status
FROM (
    SELECT
        year_month,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT late_order_id) / orders AS late_rate,
        (
            SELECT count(DISTINCT late_order_id) / count(DISTINCT order_id)
            FROM report_lines earlier
            WHERE date_diff('month', earlier.month_start, own.month_start) BETWEEN 0 AND 2
        ) AS late_rate_3m
    FROM report_lines own
    WHERE order_ts IS NOT NULL
    GROUP BY year_month, month_start
)
