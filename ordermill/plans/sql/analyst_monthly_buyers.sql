SELECT 'orders__' || order_month AS table_name,
       count(DISTINCT user_id) AS distinct_buyers,
       count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT order_id) FILTER (user_id IS NULL) AS guest_orders
FROM stored_orders
GROUP BY ALL
