SELECT
    slicer,
    value,
    count(*) AS lines,
    (row_number() OVER (PARTITION BY slicer ORDER BY value))::INT AS position,
    if(count(*) OVER (PARTITION BY slicer) = 1, value, 'All') AS selected_value
FROM (
    SELECT
        unnest(['year', 'market', 'category', 'shipping_mode', 'segment']) AS slicer,
        unnest([year_month[:4], market, category_name, shipping_mode, customer_segment]) AS value
    FROM report_lines
)
WHERE value IS NOT NULL
GROUP BY slicer, value
