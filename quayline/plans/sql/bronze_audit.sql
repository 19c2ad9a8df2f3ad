SELECT *, 'day1_initial' AS _batch_id FROM order_lines
