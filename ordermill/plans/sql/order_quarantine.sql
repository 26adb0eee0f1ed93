WITH fields AS (
    SELECT file_id, order_pos, id,
           unnest(['source_file', 'total_price', 'subtotal_price', 'total_tax', 'total_discounts',
                   'total_line_items_price', 'processed_at', 'created_at', 'updated_at',
                   'closed_at', 'cancelled_at']) AS field,
           unnest([source_file] || money_texts || time_texts) AS raw_value,
           unnest([file_date::VARCHAR] || amounts::VARCHAR[] || instants::VARCHAR[]) AS parsed
    FROM feed_checked
), required AS (
    SELECT file_id, order_pos, id,
           unnest(['id', 'processed_at', 'total_price', 'line_items', 'line_items.id']) AS field,
           unnest([id IS NULL, processed_at IS NULL, total_price IS NULL, line_items IS NULL,
                   lacks_line_id]) AS is_missing
    FROM feed_checked
)
SELECT file_id, order_pos, field, id AS order_id, 'malformed' AS problem, raw_value
FROM fields
WHERE raw_value IS NOT NULL AND parsed IS NULL
UNION ALL
SELECT file_id, order_pos, field, id, 'missing', NULL FROM required WHERE is_missing
