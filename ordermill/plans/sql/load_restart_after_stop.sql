SELECT user_id, total_orders, total_spend,
       total_orders AS stored_orders, total_spend AS stored_spend,
       (SELECT count(*) FROM kept_lines l WHERE l.user_id IS NOT DISTINCT FROM u.user_id)
           AS stored_lines
FROM feed_users u
