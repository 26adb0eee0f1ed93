-- However the feed is cut into deliveries, the user table ends as after a single load.
SELECT * EXCLUDE (action) FROM merged_users
