WITH loaded AS (
    SELECT
        max(text) FILTER (name = 'market') AS market,
        max(whole) FILTER (name = 'order_id') AS order_id,
        max(amount) FILTER (name = 'order_item_total') AS net,
        max(whole) FILTER (name = 'late_delivery_risk') AS risk,
        regexp_replace(
            trim(max(text) FILTER (name = 'order_city'), ' '), '[ \t\n\v\f\r]+', ' ', 'g'
        ) AS city
    FROM loaded_fields
    GROUP BY file_name, line_no
)
SELECT
    market,
    count(*) AS sales_rows,
    count(*) AS fulfilment_rows,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(net), 0) AS net_sales,
    count(*) FILTER (risk = 1) AS late_rows,
    count(good_value) AS corrected_rows
FROM loaded LEFT JOIN fixes ON field = 'city' AND bad_value = city
GROUP BY market
