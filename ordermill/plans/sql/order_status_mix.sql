SELECT order_month,
       coalesce(nullif(translate(trim(financial_status, ' '), capitals, small_letters), ''),
                'none') AS financial_status,
       coalesce(nullif(translate(trim(fulfillment_status, ' '), capitals, small_letters), ''),
                'none') AS fulfillment_status,
       count(*) AS order_count,
       sum(total_price)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (confirmed) AS confirmed_count,
       count(cancelled_at) AS cancelled_count,
       count(closed_at) AS closed_count,
       median(epoch_us(closed_at) - epoch_us(processed_at)) / 1000000 AS median_close_seconds
FROM distinct_orders, alphabet
GROUP BY 1, 2, 3
