WITH paired AS (
    SELECT *, row_number() OVER copies AS copy_no, lag(valid_copies) OVER copies AS earlier
    FROM valid_copies
    WINDOW copies AS (PARTITION BY order_id ORDER BY arrival)
)
SELECT file_id, order_pos, order_id, copy_no,
       concat_ws(',',
           if(cancelled_at IS DISTINCT FROM earlier.cancelled_at, 'cancelled_at', NULL),
           if(closed_at IS DISTINCT FROM earlier.closed_at, 'closed_at', NULL),
           if(financial_status IS DISTINCT FROM earlier.financial_status, 'financial_status', NULL),
           if(fulfillment_status IS DISTINCT FROM earlier.fulfillment_status,
              'fulfillment_status', NULL),
           if(line_items IS DISTINCT FROM earlier.line_items, 'line_items', NULL),
           if(processed_at IS DISTINCT FROM earlier.processed_at, 'processed_at', NULL),
           if(total_price IS DISTINCT FROM earlier.total_price, 'total_price', NULL),
           if(updated_at IS DISTINCT FROM earlier.updated_at, 'updated_at', NULL),
           if(user_id IS DISTINCT FROM earlier.user_id, 'user_id', NULL)) AS changed_fields,
       file_id = earlier.file_id AS same_file
FROM paired
WHERE copy_no > 1
