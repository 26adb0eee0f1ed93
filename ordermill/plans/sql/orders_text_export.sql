SELECT order_id, user_id, email, total_price::VARCHAR AS total_price,
       strftime(processed_at, '%Y-%m-%d %H:%M:%S+0000') AS processed_at,
       strftime(created_at, '%Y-%m-%d %H:%M:%S+0000') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S+0000') AS updated_at,
       strftime(closed_at, '%Y-%m-%d %H:%M:%S+0000') AS closed_at,
       strftime(cancelled_at, '%Y-%m-%d %H:%M:%S+0000') AS cancelled_at,
       note
FROM kept_orders
