SELECT *
FROM (
    SELECT order_id,
           unnest(['number_offset', 'subtotal', 'total', 'file_month']) AS rule,
           order_month,
           unnest([
               order_number::DECIMAL(28, 2) - number - 1000,
               subtotal_price::DECIMAL(28, 2) - total_line_items_price + total_discounts,
               total_price::DECIMAL(28, 2) - subtotal_price - total_tax,
               CASE WHEN regexp_full_match(order_month, '\d{4}_(0[1-9]|1[0-2])')
                    THEN 12 * (order_month[1:4]::INT - year(processed_at))
                         + order_month[6:7]::INT - month(processed_at) END
           ])::DECIMAL(28, 2) AS difference
    FROM distinct_orders
)
WHERE difference <> 0
