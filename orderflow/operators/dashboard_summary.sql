-- The dashboard's single summary row.
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT order_id, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS amount, SUM(CAST(quantity AS BIGINT)) AS items
      FROM l GROUP BY order_id),
t AS (SELECT o.*, CAST(COALESCE(a.amount, 0) AS DECIMAL(38,2)) AS total_amount,
             CAST(COALESCE(a.items, 0) AS BIGINT) AS item_count
      FROM o LEFT JOIN a ON a.order_id = o.id), e AS (SELECT DISTINCT * FROM status_log),
p AS (SELECT * FROM e WHERE to_status = 'PREPARING'),
r AS (SELECT * FROM e WHERE to_status = 'READY')
SELECT CAST(COALESCE(SUM(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) AS DECIMAL(38,2)) AS net,
       CAST(COALESCE(SUM(CASE WHEN status IN ('PREPARING', 'READY') THEN total_amount END), 0) AS DECIMAL(38,2)) AS incoming,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-12-30 18:30:00+00') AS BIGINT) AS today_orders,
       COALESCE(CAST(COUNT(*) FILTER (WHERE status = 'CANCELLED') AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS cancellation_rate,
       (SELECT AVG((epoch_us(r.created_at) - epoch_us(p.created_at)) / 1000000.0)
        FROM p JOIN r ON r.order_id = p.order_id AND r.created_at > p.created_at) AS average_prep_seconds
FROM t
