SELECT order_id, order_month, user_id, email, number, order_number, checkout_id, confirmed,
       financial_status, fulfillment_status, referring_site,
       total_price, subtotal_price, total_tax, total_discounts, total_line_items_price,
       processed_at, created_at, updated_at, closed_at, cancelled_at, note, extra, line_item_total
FROM kept_orders
