WITH numbered AS (
    SELECT row_number() OVER (ORDER BY batch_no, file_id, order_pos) - 1 AS row_no,
           file_id, order_pos, id, user_id, processed_at, total_price, len(line_items) AS lines
    FROM order_feed
)
SELECT 'head' AS pick, * EXCLUDE (lines) FROM numbered WHERE row_no < 100
UNION ALL
SELECT 'nth', * EXCLUDE (lines) FROM numbered WHERE row_no = 10
UNION ALL
SELECT 'first_multi_line', * EXCLUDE (lines) FROM numbered
WHERE row_no = (SELECT min(row_no) FROM numbered WHERE lines >= 2)
