WITH users AS (
    SELECT (epoch_us(max(processed_at)) - epoch_us(min(processed_at))) // 86400000000 + 1 AS days,
           sum(units) AS items
    FROM first_copies
    GROUP BY user_id
)
SELECT measure, value, count(*) AS frequency
FROM (
    SELECT 'cancelled_at', strftime(cancelled_at, '%Y-%m-%d %H:%M:%S+0000') FROM first_copies
    UNION ALL SELECT 'total_days', days::VARCHAR FROM users
    UNION ALL SELECT 'total_items', items::VARCHAR FROM users
) AS observed(measure, value)
GROUP BY ALL
