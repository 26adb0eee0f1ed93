SELECT order_id, user_id, total_price, line_item_total, units AS item_total,
       list_unique(list_transform(line_items, lambda line: line.variant_id))::BIGINT
           AS distinct_variants
FROM kept_orders
WHERE line_item_total >= 2
