SELECT
    batch_id,
    count(*) AS changes,
    count(DISTINCT order_item_id) AS order_items,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 24 * 3600e6) AS late_changes,
    make_timestamp(epoch_us(min(changed_at))) AS first_changed_at,
    make_timestamp(epoch_us(max(changed_at))) AS last_changed_at,
    make_timestamp(epoch_us(max(received_at))) AS last_received_at,
    sum(net)::DOUBLE AS net_sales
FROM changes
GROUP BY batch_id
