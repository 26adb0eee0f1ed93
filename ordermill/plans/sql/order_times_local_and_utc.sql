SELECT file_id, order_pos, field, utc_time,
       utc_time + to_minutes(minutes_east) AS local_time,
       CASE WHEN utc_time IS NOT NULL THEN minutes_east END AS offset_minutes,
       strftime(local_time, '%H:%M:%S') AS local_clock,
       strftime(utc_time, '%H:%M:%S') AS utc_clock
FROM (
    SELECT file_id, order_pos,
           unnest(['processed_at', 'created_at', 'updated_at', 'closed_at', 'cancelled_at'])
               AS field,
           unnest(time_texts) AS text, unnest(instants) AS utc_time, unnest(offsets) AS minutes_east
    FROM feed_values
)
WHERE text IS NOT NULL
