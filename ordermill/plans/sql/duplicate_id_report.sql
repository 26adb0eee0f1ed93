SELECT file_id, order_pos, -1 AS line_pos, 'order' AS kind, order_id, NULL::BIGINT AS line_item_id,
       first_value(file_id) OVER copies AS first_file_id, order_id AS first_order_id
FROM valid_copies
WINDOW copies AS (PARTITION BY order_id ORDER BY arrival)
QUALIFY row_number() OVER copies > 1
UNION ALL
SELECT file_id, order_pos, line_pos::INT, 'line', order_id, line_item_id,
       first_value(file_id) OVER line_copies, first_value(order_id) OVER line_copies
FROM line_entries SEMI JOIN first_copies USING (arrival)
WINDOW line_copies AS (PARTITION BY line_item_id ORDER BY arrival, line_pos)
QUALIFY row_number() OVER line_copies > 1
