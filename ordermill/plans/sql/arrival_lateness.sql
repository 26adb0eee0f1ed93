SELECT batch_no, (file_date - local_date)::INT AS days_late,
       count(*) FILTER (is_first) AS first_copies,
       count(*) FILTER (NOT is_first) AS repeat_copies,
       coalesce(sum(total_price) FILTER (is_first), 0)::DECIMAL(28, 2) AS first_spend,
       count(*) FILTER (is_first AND order_month <> strftime(processed_at, '%Y_%m')) AS other_month
FROM (SELECT *, arrival = min(arrival) OVER (PARTITION BY order_id) AS is_first FROM valid_copies)
GROUP BY ALL
