SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN coalesce(l.lines, 0) < line_item_total THEN 'too_few'
            ELSE 'too_many' END AS problem,
       order_month, line_item_total, coalesce(l.lines, 0) AS stored_lines
FROM distinct_orders o
FULL JOIN (SELECT order_id, count(*) AS lines FROM distinct_lines GROUP BY ALL) l USING (order_id)
WHERE line_item_total IS DISTINCT FROM coalesce(l.lines, 0)
