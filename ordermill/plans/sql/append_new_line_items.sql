SELECT line_item_id, order_id, variant_id, product_id, quantity FROM new_lines
