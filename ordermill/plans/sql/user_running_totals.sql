SELECT order_id, user_id,
       row_number() OVER history AS orders_so_far,
       (sum(total_price) OVER history)::DECIMAL(28, 2) AS spend_so_far,
       (epoch_us(processed_at) - epoch_us(min(processed_at) OVER history)) // 86400000000 + 1
           AS days_so_far,
       (epoch_us(processed_at) - epoch_us(lag(processed_at) OVER history)) // 1000000
           AS seconds_since_previous
FROM buyer_orders
WINDOW history AS (PARTITION BY user_id ORDER BY processed_at, order_id)
