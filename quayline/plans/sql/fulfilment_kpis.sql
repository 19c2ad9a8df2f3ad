SELECT
    if(grouping(shipping_mode) = 0, 'mode', 'total') AS level,
    shipping_mode,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT late_order_id) AS late_orders,
    count(DISTINCT order_id) FILTER (late_delivery_risk = 0) AS on_time_orders,
    late_orders / orders AS late_rate,
    on_time_orders / orders AS on_time_rate,
    avg(days_for_shipping_real) AS avg_real_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_days,
    avg_real_days - avg_scheduled_days AS shipping_gap,
    avg(variance) AS avg_variance
FROM lines
GROUP BY ROLLUP (shipping_mode)
