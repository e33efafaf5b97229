-- Each order's total value and item count.
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT order_id, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS amount, SUM(CAST(quantity AS BIGINT)) AS items
      FROM l GROUP BY order_id),
t AS (SELECT o.*, CAST(COALESCE(a.amount, 0) AS DECIMAL(38,2)) AS total_amount,
             CAST(COALESCE(a.items, 0) AS BIGINT) AS item_count
      FROM o LEFT JOIN a ON a.order_id = o.id)
SELECT id, status, created_at, total_amount, item_count FROM t
