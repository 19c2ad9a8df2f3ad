WITH judged AS (
    SELECT
        market,
        shipping_mode,
        bool_or(arrived) AS is_delivered,
        bool_and(transit <= sla_days) FILTER (arrived) AS is_on_time,
        bool_or(canceled) AS has_canceled,
        list(ship_date - order_date + transit) FILTER (arrived) AS leads
    FROM (
        SELECT
            *,
            ship_ts IS NOT NULL AND NOT canceled AS arrived,
            coalesce(days_for_shipping_real, 0) AS transit
        FROM lines
    )
    GROUP BY market, shipping_mode, order_id
)
SELECT
    market,
    shipping_mode,
    count(*) AS orders,
    count(*) FILTER (is_delivered) AS delivered_orders,
    count(*) FILTER (is_on_time) AS on_time_orders,
    count(*) FILTER (is_on_time AND NOT has_canceled) AS otif_orders,
    on_time_orders / nullif(delivered_orders, 0) AS otd_rate,
    otif_orders / orders AS otif_lite_rate,
    list_avg(flatten(list(leads))) AS avg_lead_days
FROM judged
GROUP BY market, shipping_mode
