SELECT batch_no, field, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '' OR (field = 'line_items' AND text = '[]')) AS empty_count,
       null_count / row_count AS null_share,
       2 * null_count > row_count AS mostly_null
FROM (SELECT batch_no, COLUMNS(* EXCLUDE (file_id, order_pos, batch_no, source_file))::VARCHAR
      FROM order_feed)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (batch_no))))
GROUP BY batch_no, field
