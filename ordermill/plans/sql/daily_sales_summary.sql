WITH dated AS (
    SELECT processed_at::DATE AS day, user_id, total_price,
           min(processed_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM distinct_orders
    WHERE processed_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_date
    FROM dated
)
SELECT order_date,
       count(*) FILTER (day = order_date) AS order_count,
       coalesce(sum(total_price) FILTER (day = order_date), 0)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT user_id) FILTER (day = order_date) AS buyers,
       count(DISTINCT user_id) FILTER (first_day = order_date) AS new_buyers,
       coalesce(sum(total_price) FILTER (day >= order_date - 6), 0)::DECIMAL(28, 2) AS revenue_7d,
       count(DISTINCT user_id) AS buyers_30d
FROM calendar LEFT JOIN dated ON day BETWEEN order_date - 29 AND order_date
GROUP BY order_date
