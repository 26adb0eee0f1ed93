-- The answer to the question that is asked by default: monthly sales by marketing consent.
SELECT order_month, coalesce(buyer_accepts_marketing, false) AS accepts_marketing,
       count(DISTINCT user_id) AS buyers, count(*) AS order_count,
       sum(total_price)::DECIMAL(28, 2) AS revenue
FROM distinct_orders LEFT JOIN stored_users USING (user_id)
GROUP BY ALL
