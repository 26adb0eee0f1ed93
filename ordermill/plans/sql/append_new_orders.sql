SELECT order_id, file_id, order_month, user_id, processed_at, total_price, line_item_total, note
FROM new_orders
UNION ALL
SELECT order_id, file_id, order_month, user_id, make_timestamp(epoch_us(processed_at)), total_price,
       line_item_total, NULL
FROM stored_orders
