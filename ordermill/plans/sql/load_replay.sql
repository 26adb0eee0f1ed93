WITH totals AS (
    SELECT 'orders__' || order_month AS table_name, count(*) AS row_count, sum(total_price) AS total
    FROM kept_orders
    GROUP BY order_month
    UNION ALL SELECT 'order_line_item_mapping', count(*), sum(quantity)::BIGINT FROM kept_lines
    UNION ALL SELECT 'user_stats', count(*), sum(total_spend) FROM feed_users
    UNION ALL SELECT 'user_staging', 0, 0
)
SELECT unnest([1, 2]) AS run_no, table_name, row_count,
       coalesce(total, 0)::DECIMAL(28, 2) AS control_total
FROM totals
