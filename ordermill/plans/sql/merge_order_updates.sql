WITH candidates AS (
    SELECT order_id, 0 AS arrival, order_month, user_id, total_price, updated_at, closed_at,
           cancelled_at, financial_status
    FROM distinct_orders
    UNION ALL
    SELECT order_id, arrival, order_month, user_id, total_price, updated_at, closed_at,
           cancelled_at, financial_status
    FROM valid_copies
)
SELECT order_id,
       CASE WHEN arrival = 0 THEN 'kept'
            WHEN min(arrival) OVER copies = 0 THEN 'updated' ELSE 'inserted' END AS action,
       first_value(order_month) OVER copies AS order_month,
       user_id, total_price, updated_at, closed_at, cancelled_at, financial_status
FROM candidates
WINDOW copies AS (PARTITION BY order_id ORDER BY arrival)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, arrival) = 1
