-- However the feed is cut into deliveries, the state ends as the batch result.
SELECT * FROM feed_users
