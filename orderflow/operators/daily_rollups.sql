-- Per local day: placed, cancelled and live orders, live revenue and items.
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT order_id, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS amount, SUM(CAST(quantity AS BIGINT)) AS items
      FROM l GROUP BY order_id),
t AS (SELECT o.*, CAST(COALESCE(a.amount, 0) AS DECIMAL(38,2)) AS total_amount,
             CAST(COALESCE(a.items, 0) AS BIGINT) AS item_count
      FROM o LEFT JOIN a ON a.order_id = o.id)
SELECT CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS placed,
       CAST(COUNT(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE status <> 'CANCELLED') AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status <> 'CANCELLED'), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(SUM(item_count) FILTER (WHERE status <> 'CANCELLED'), 0) AS BIGINT) AS items
FROM t GROUP BY 1
