SELECT file_id, order_pos, order_id,
       if(order_id IN (SELECT order_id FROM stored_orders), 'stored', 'seen') AS reason,
       row_number() OVER copies AS copy_no,
       first_value(file_id) OVER copies AS first_file_id
FROM valid_copies
WINDOW copies AS (PARTITION BY order_id ORDER BY arrival)
QUALIFY copy_no > 1 OR order_id IN (SELECT order_id FROM stored_orders)
