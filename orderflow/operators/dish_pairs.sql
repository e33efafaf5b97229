WITH d AS (SELECT DISTINCT l.order_id, l.item_name FROM order_lines l
           WHERE l.order_id IN (SELECT id FROM food_orders WHERE status <> 'CANCELLED')),
c AS (SELECT item_name, count(*) AS n FROM d GROUP BY item_name)
SELECT a.item_name AS dish_a, b.item_name AS dish_b, count(*) AS orders_both, any_value(ca.n) AS orders_a,
       any_value(cb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM d) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM d a JOIN d b ON a.order_id = b.order_id AND a.item_name < b.item_name
JOIN c ca ON ca.item_name = a.item_name JOIN c cb ON cb.item_name = b.item_name
GROUP BY ALL
