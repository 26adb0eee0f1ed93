SELECT * FROM feed_users
