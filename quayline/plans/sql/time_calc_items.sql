WITH spans AS (
    SELECT
        year_month AS own_label,
        month_start AS own_month,
        unnest(['Current', 'MTD', 'YTD', 'Last Year', 'Rolling 12M']) AS item,
        unnest([0, 0, 0, 12, 0]) AS nearest,
        unnest([0, 0, month(month_start) - 1, 12, 11]) AS furthest
    FROM (SELECT DISTINCT year_month, month_start FROM dated)
),
figures AS (
    SELECT
        own_label AS year_month,
        unnest(['net_sales', 'orders', 'late_rate', 'rebate']) AS measure,
        item,
        unnest([
            sum(net)::DOUBLE,
            nullif(count(DISTINCT order_id), 0),
            count(DISTINCT late_order_id) / nullif(count(DISTINCT order_id), 0),
            sum(net) * if(sum(net) > 5e6, 0.05, if(sum(net) > 1e6, 0.03, 0.01))
        ]) AS value
    FROM spans LEFT JOIN dated
        ON date_diff('month', month_start, own_month) BETWEEN nearest AND furthest
    GROUP BY own_label, item
)
SELECT * FROM figures
UNION ALL
SELECT year_month, measure, 'YoY %', (now.value - earlier.value) / nullif(earlier.value, 0)
FROM figures now JOIN figures earlier USING (year_month, measure)
WHERE now.item = 'Current' AND earlier.item = 'Last Year'
