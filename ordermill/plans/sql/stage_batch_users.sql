SELECT *,
       CASE WHEN user_id IN (SELECT user_id FROM stored_users)
            THEN 'user_staging' ELSE 'user_stats' END AS target
FROM delivered_users
