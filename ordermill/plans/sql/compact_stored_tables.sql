WITH entries AS (
    SELECT 'orders__' || order_month AS table_name, total_price::DECIMAL(28, 2) AS amount,
           row_number() OVER (PARTITION BY order_id ORDER BY file_id) = 1 AS stays
    FROM stored_orders
    UNION ALL
    SELECT 'order_line_item_mapping', quantity,
           row_number() OVER (PARTITION BY line_item_id ORDER BY file_id) = 1
    FROM stored_line_items
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_before,
       coalesce(sum(amount) FILTER (stays), 0)::DECIMAL(28, 2) AS total_after
FROM entries
GROUP BY table_name
