WITH viewers AS (
    SELECT
        *,
        (SELECT list(granted) FROM rights WHERE email = lower(rtrim(user_email, ' '))) AS allowed
    FROM report_views
),
seen AS (
    SELECT view_id, order_id, late_order_id, net, market
    FROM viewers JOIN lines
        ON (coalesce(len(order_years), 0) = 0 OR list_contains(order_years, order_year))
        AND (coalesce(len(markets), 0) = 0 OR list_contains(markets, market))
        AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category_name))
        AND (coalesce(len(shipping_modes), 0) = 0 OR list_contains(shipping_modes, shipping_mode))
        AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, customer_segment))
        AND CASE user_role
            WHEN 'Executive' THEN true
            WHEN 'MarketManager' THEN list_contains(allowed, lower(rtrim(market, ' ')))
        END
)
SELECT
    view_id,
    count(order_id) AS lines,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(net), 0)::DOUBLE AS net_sales,
    count(DISTINCT late_order_id) / nullif(orders, 0) AS late_rate,
    if(count(DISTINCT market) = 1, min(market), 'All Markets') AS market_title
FROM report_views LEFT JOIN seen USING (view_id)
GROUP BY view_id
