WITH credited AS (
    SELECT user_id, total_price, count(*) OVER (PARTITION BY user_id) AS orders,
           first_value(regexp_extract(referring_site, '^[A-Za-z]+://([^/:?#]*)', 1))
               OVER (PARTITION BY user_id ORDER BY processed_at, order_id) AS site
    FROM buyer_orders
)
SELECT coalesce(nullif(regexp_replace(translate(site, capitals, small_letters), '^www\.', ''), ''),
                '(none)') AS host,
       count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (orders >= 2) AS repeat_buyers,
       count(*) AS order_count,
       sum(total_price)::DECIMAL(28, 2) AS revenue
FROM credited, alphabet
GROUP BY ALL
