SELECT
    category_name,
    count(*) AS lines,
    avg(rate) AS mean_rate,
    avg(margin) AS mean_margin,
    if(count(DISTINCT rate) > 1, regr_slope(margin, rate), NULL) AS slope,
    if(count(DISTINCT rate) > 1, regr_intercept(margin, rate), NULL) AS intercept,
    if(slope < -0.000001, -intercept / slope, NULL) AS break_even_rate
FROM (
    SELECT
        category_name,
        order_item_discount_rate AS rate,
        order_profit_per_order / order_item_total AS margin
    FROM lines
    WHERE order_item_total > 0
)
WHERE rate IS NOT NULL AND margin IS NOT NULL
GROUP BY category_name
