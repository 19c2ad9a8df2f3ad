WITH viewers AS (
    SELECT
        *,
        (SELECT list(granted) FROM rights WHERE email = lower(rtrim(user_email, ' '))) AS allowed
    FROM report_views
),
bought AS (SELECT *, min(order_year) OVER (PARTITION BY customer_id) AS first_year FROM purchases),
seen AS (
    SELECT view_id, customer_id, order_id, first_year < list_min(order_years) AS is_returning
    FROM viewers JOIN bought
        ON if(len(order_years) > 0, list_contains(order_years, order_year), order_year <> 2018)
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
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (is_returning IS NOT true) AS new_customers,
    active_customers - new_customers AS returning_customers,
    coalesce(returning_customers / nullif(active_customers, 0), 0) AS returning_rate,
    count(DISTINCT order_id) / nullif(active_customers, 0) AS orders_per_customer,
    if(returning_rate < 0.65, 'red', 'ok') AS status
FROM report_views LEFT JOIN seen USING (view_id)
GROUP BY view_id
