SELECT order_month,
       coalesce(nullif(translate(trim(customer_locale, ' '), capitals || '_', small_letters || '-'),
                       ''), 'unknown') AS locale,
       count(*) AS order_count,
       count(DISTINCT user_id) AS buyers,
       sum(total_price)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(l.quantity), 0)::BIGINT AS units
FROM alphabet, distinct_orders
LEFT JOIN stored_users USING (user_id)
LEFT JOIN (SELECT order_id, sum(quantity) AS quantity FROM distinct_lines GROUP BY ALL) l
    USING (order_id)
GROUP BY ALL
