WITH truth AS (
    SELECT user_id, count(*) AS total_orders, sum(total_price) AS total_spend,
           min(processed_at) AS min_processed_at, max(processed_at) AS max_processed_at
    FROM distinct_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id,
       CASE WHEN s.user_id IS NULL THEN 'insert'
            WHEN t.user_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(t.total_orders, 0) AS total_orders,
       coalesce(t.total_spend, 0)::DECIMAL(28, 2) AS total_spend,
       t.min_processed_at, t.max_processed_at,
       s.total_orders AS old_total_orders, s.total_spend AS old_total_spend
FROM users_on_record s FULL JOIN truth t USING (user_id)
WHERE s.total_orders IS DISTINCT FROM t.total_orders
   OR s.total_spend IS DISTINCT FROM t.total_spend
   OR s.min_processed_at IS DISTINCT FROM t.min_processed_at
   OR s.max_processed_at IS DISTINCT FROM t.max_processed_at
