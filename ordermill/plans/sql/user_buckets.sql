SELECT user_id,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT
           AS orders_bucket,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT
           AS spend_bucket,
       CASE WHEN max_processed_at IS NOT NULL THEN
           1 + 5 * (rank() OVER (ORDER BY max_processed_at NULLS LAST) - 1)
               // count(max_processed_at) OVER ()
       END::INT AS recency_bucket
FROM stored_users
