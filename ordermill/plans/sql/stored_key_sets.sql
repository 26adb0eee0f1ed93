SELECT table_name, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stored_orders', 'order_id', order_id FROM stored_orders
    UNION ALL SELECT 'stored_line_items', 'line_item_id', line_item_id FROM stored_line_items
    UNION ALL SELECT 'stored_line_items', 'order_id', order_id FROM stored_line_items
    UNION ALL SELECT 'stored_users', 'user_id', user_id FROM stored_users
) AS stored_keys(table_name, column_name, key_value)
GROUP BY ALL
