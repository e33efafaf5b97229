-- Non-cancelled orders and revenue on each of the 14 local days ending 2026-12-31.
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT order_id, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS amount, SUM(CAST(quantity AS BIGINT)) AS items
      FROM l GROUP BY order_id),
t AS (SELECT o.*, CAST(COALESCE(a.amount, 0) AS DECIMAL(38,2)) AS total_amount,
             CAST(COALESCE(a.items, 0) AS BIGINT) AS item_count
      FROM o LEFT JOIN a ON a.order_id = o.id),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-12-18', DATE '2026-12-31', INTERVAL 1 DAY) g(d)),
per AS (SELECT CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS day, COUNT(*) AS orders, SUM(total_amount) AS revenue
        FROM t WHERE status <> 'CANCELLED' GROUP BY 1)
SELECT days.day, CAST(COALESCE(per.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(per.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM days LEFT JOIN per ON per.day = days.day
