WITH members AS (
    SELECT *, date_trunc('month', min(processed_at) OVER (PARTITION BY user_id)) AS cohort
    FROM buyer_orders
)
SELECT strftime(cohort, '%Y_%m') AS cohort_month,
       date_diff('month', cohort, date_trunc('month', processed_at))::INT AS months_since,
       cohort_size,
       count(DISTINCT user_id) AS active_users,
       sum(total_price)::DECIMAL(28, 2) AS revenue,
       active_users / cohort_size AS retention
FROM members
JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL)
    USING (cohort)
GROUP BY 1, 2, 3
