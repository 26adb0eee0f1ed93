SELECT processed_at::DATE AS order_date, count(*) AS order_count,
       sum(total_price)::DECIMAL(28, 2) AS revenue, count(cancelled_at) AS cancelled_count,
       count(DISTINCT user_id) AS buyers, sum(units)::BIGINT AS units
FROM kept_orders
GROUP BY ALL
