WITH weekly AS (SELECT *, date_trunc('week', order_date)::DATE AS monday FROM dated),
weeks AS (
    SELECT order_region_std AS region, unnest(generate_series(
        min(min(monday)) OVER (), max(max(monday)) OVER (), INTERVAL 7 DAY
    ))::DATE AS week_start
    FROM weekly
    GROUP BY order_region_std
),
covered AS (
    SELECT
        region, week_start, order_id, late_order_id, net,
        monday = week_start AS in_week,
        week_start - (SELECT min(monday) FROM weekly) >= 56 AS has_baseline
    FROM weeks LEFT JOIN weekly
        ON order_region_std IS NOT DISTINCT FROM region AND week_start - monday BETWEEN 0 AND 56
)
SELECT
    region,
    week_start,
    sum(if(in_week, net, 0))::DOUBLE AS net_sales,
    count(DISTINCT late_order_id) FILTER (in_week)
        / nullif(count(DISTINCT order_id) FILTER (in_week), 0) AS late_rate,
    if(has_baseline, sum(if(NOT in_week, net, 0))::DOUBLE / 8, NULL) AS baseline_net_sales,
    count(DISTINCT late_order_id) FILTER (NOT in_week)
        / nullif(count(DISTINCT order_id) FILTER (has_baseline AND NOT in_week), 0)
        AS baseline_late_rate,
    net_sales / nullif(baseline_net_sales, 0) AS sales_index
FROM covered
GROUP BY region, week_start, has_baseline
