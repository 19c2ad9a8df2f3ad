SELECT
    order_item_id, order_id, customer_id, order_date_dateorders, delivery_status,
    late_delivery_risk,
    order_item_total AS net_sales,
    order_profit_per_order AS profit,
    change_id,
    coalesce(batch_id, 'day1_initial') AS _batch_id,
    CASE
        WHEN change_id IS NULL THEN 'kept'
        WHEN order_item_id IN (SELECT order_item_id FROM order_lines) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM newest_lines
