SELECT
    order_id,
    count(*) AS lines,
    count(*) - count(delivery_status) AS open_lines,
    count(*) FILTER (canceled) AS canceled_lines,
    sum(net)::DOUBLE AS net_sales,
    bool_or(late) AS is_late,
    if(is_late, net_sales, 0) AS revenue_at_risk,
    0.03 * revenue_at_risk AS sla_penalty,
    make_timestamp(epoch_us(max(changed_at))) AS last_changed_at
FROM newest_lines
WHERE change_id IS NOT NULL
GROUP BY order_id
