-- First page of 20 orders of existing customers, newest first, with totals.
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT order_id, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS amount, SUM(CAST(quantity AS BIGINT)) AS items
      FROM l GROUP BY order_id),
t AS (SELECT o.*, CAST(COALESCE(a.amount, 0) AS DECIMAL(38,2)) AS total_amount,
             CAST(COALESCE(a.items, 0) AS BIGINT) AS item_count
      FROM o LEFT JOIN a ON a.order_id = o.id),
m AS (SELECT t.* FROM t JOIN (SELECT DISTINCT id FROM patrons) c ON c.id = t.customer_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC, length(order_number) DESC, order_number DESC, id) AS position FROM m)
SELECT CAST(position AS BIGINT) AS position, id, order_number, status, created_at, total_amount, item_count,
       CAST((SELECT COUNT(*) FROM m) AS BIGINT) AS total,
       CAST(CEIL((SELECT COUNT(*) FROM m) / 20.0) AS BIGINT) AS total_pages
FROM r WHERE position <= 20
