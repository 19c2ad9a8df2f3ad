WITH sold AS (
    SELECT lower(rtrim(market, ' ')) AS granted, count(*) AS sold_lines, sum(net) AS sold_for
    FROM lines
    GROUP BY 1
),
managed AS (
    SELECT granted, count(email) AS emails FROM rights WHERE granted IS NOT NULL GROUP BY granted
)
SELECT
    granted AS market,
    coalesce(emails, 0) AS managers,
    coalesce(sold_lines, 0) AS lines,
    coalesce(sold_for, 0)::DOUBLE AS net_sales,
    if(sold_lines IS NULL, 'no_data', if(managers = 0, 'no_manager', 'ok')) AS status
FROM sold FULL JOIN managed USING (granted)
