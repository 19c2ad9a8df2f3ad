SELECT
    shipping_mode,
    avg(days_for_shipping_real) AS avg_real_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_days,
    avg_real_days - avg_scheduled_days AS shipping_gap,
    avg(variance) AS avg_variance,
    sum(freight)::DOUBLE AS freight_cost,
    count(DISTINCT late_order_id) / count(DISTINCT order_id) AS late_rate,
    late_rate - 0.45 AS late_rate_over_target,
    CASE WHEN avg_variance > 0 THEN 'red' WHEN avg_variance <= 0 THEN 'ok' END AS variance_status
FROM report_lines
GROUP BY shipping_mode
