WITH monthly AS (
    SELECT order_month, variant_id, coalesce(sum(quantity), 0)::BIGINT AS units,
           count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers
    FROM distinct_lines JOIN distinct_orders USING (order_id)
    WHERE variant_id IS NOT NULL AND cancelled_at IS NULL
    GROUP BY ALL
)
SELECT order_month,
       (row_number() OVER (PARTITION BY order_month ORDER BY units DESC, variant_id))::INT
           AS sales_rank,
       variant_id, units, order_count, buyers
FROM monthly
QUALIFY sales_rank <= 10
