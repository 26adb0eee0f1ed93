WITH batches AS (
    SELECT batch_no, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS rows_invalid
    FROM feed_checked
    GROUP BY batch_no
), batch_users AS (
    SELECT batch_no,
           batch_no = min(batch_no) OVER (PARTITION BY user_id)
               AND NOT coalesce(user_id IN (SELECT user_id FROM stored_users), false) AS is_new
    FROM (SELECT DISTINCT batch_no, user_id FROM new_orders)
)
SELECT b.*,
       (SELECT count(*) FROM new_orders WHERE batch_no = b.batch_no) AS orders_added,
       (SELECT count(*) FROM new_lines WHERE batch_no = b.batch_no) AS lines_added,
       (SELECT count(*) FROM batch_users WHERE batch_no = b.batch_no AND is_new) AS users_inserted,
       (SELECT count(*) FROM batch_users WHERE batch_no = b.batch_no AND NOT is_new)
           AS users_updated,
       ((SELECT coalesce(sum(total_spend), 0) FROM stored_users)
           + (SELECT coalesce(sum(total_price), 0) FROM new_orders WHERE batch_no <= b.batch_no)
       )::DECIMAL(28, 2) AS spend_after
FROM batches b
