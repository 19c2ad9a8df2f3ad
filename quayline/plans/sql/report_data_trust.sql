SELECT
    if(change_id IS NULL, 'initial', 'feed') AS source,
    coalesce(batch_id, 'day1_initial') AS batch_id,
    count(*) AS row_count,
    count(DISTINCT order_item_id) AS order_items,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    row_count - count(DISTINCT coalesce(change_id, order_item_id)) AS repeated_rows,
    sum(4 - list_count([customer_id, product_card_id, category_id, department_id]))::BIGINT
        AS missing_keys,
    make_timestamp(epoch_us(max(received_at))) AS last_refresh,
    if(repeated_rows > 0, 'red', 'ok') AS row_status,
    if(missing_keys > 0, 'red', 'ok') AS key_status
FROM described
GROUP BY 1, 2
