SELECT *, (epoch_us(max_processed_at) - epoch_us(min_processed_at)) // 86400000000 + 1 AS total_days
FROM users_on_record
