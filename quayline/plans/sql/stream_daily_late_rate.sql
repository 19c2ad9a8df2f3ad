SELECT
    make_timestamp(epoch_us(changed_at))::DATE AS change_date,
    market,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT late_order_id) AS late_orders,
    late_orders / orders AS late_rate,
    if(late_rate >= 0.60, 'red', if(late_rate >= 0.45, 'amber', 'ok')) AS status
FROM changes
WHERE late_delivery_risk IS NOT NULL
GROUP BY 1, 2
