-- Every PREPARING event with each strictly later READY event of its order.
WITH e AS (SELECT DISTINCT * FROM status_log),
p AS (SELECT * FROM e WHERE to_status = 'PREPARING'),
r AS (SELECT * FROM e WHERE to_status = 'READY')
SELECT p.id AS prep_event_id, r.id AS ready_event_id, p.order_id, p.staff_id, p.created_at AS started_at,
       r.created_at AS ready_at,
       (epoch_us(r.created_at) - epoch_us(p.created_at)) / 1000000.0 AS prep_seconds
FROM p LEFT JOIN r ON r.order_id = p.order_id AND r.created_at > p.created_at
