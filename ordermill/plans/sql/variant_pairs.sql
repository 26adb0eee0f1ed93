WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY variant_id) AS orders
    FROM (SELECT DISTINCT order_id, variant_id FROM distinct_lines WHERE variant_id IS NOT NULL)
)
SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, count(*) AS pair_orders,
       a.orders AS a_orders, b.orders AS b_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.variant_id < b.variant_id
GROUP BY a.variant_id, b.variant_id, a.orders, b.orders
HAVING count(*) >= 2
