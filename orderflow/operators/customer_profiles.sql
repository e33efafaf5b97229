WITH o AS (SELECT DISTINCT * FROM food_orders), l AS (SELECT DISTINCT * FROM order_lines),
dish AS (SELECT o.customer_id, l.item_name, sum(l.quantity) AS n FROM o JOIN l ON l.order_id = o.id
         WHERE o.status <> 'CANCELLED' GROUP BY ALL),
best AS (SELECT customer_id, item_name FROM dish
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, item_name) = 1)
SELECT p.id,
       (SELECT count(*) FROM o WHERE o.customer_id = p.id AND o.status <> 'CANCELLED') AS orders,
       (SELECT count(*) FROM o WHERE o.customer_id = p.id AND o.status = 'CANCELLED') AS cancelled,
       coalesce((SELECT sum(l.quantity * l.unit_price) FROM o JOIN l ON l.order_id = o.id
                 WHERE o.customer_id = p.id AND o.status <> 'CANCELLED'), 0)::DECIMAL(38, 2) AS spent,
       (SELECT min(created_at) FROM o WHERE o.customer_id = p.id AND o.status <> 'CANCELLED') AS first_order_at,
       (SELECT max(created_at) FROM o WHERE o.customer_id = p.id AND o.status <> 'CANCELLED') AS last_order_at,
       (SELECT item_name FROM best WHERE best.customer_id = p.id) AS favourite_dish
FROM (SELECT DISTINCT * FROM patrons) p
