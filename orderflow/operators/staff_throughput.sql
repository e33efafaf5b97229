-- Starts, finishes and mean preparation time per starter.
WITH e AS (SELECT DISTINCT * FROM status_log),
p AS (SELECT * FROM e WHERE to_status = 'PREPARING'),
r AS (SELECT * FROM e WHERE to_status = 'READY'),
pairs AS (SELECT p.staff_id, r.id AS ready_event_id,
                 (epoch_us(r.created_at) - epoch_us(p.created_at)) / 1000000.0 AS prep_seconds
          FROM p LEFT JOIN r ON r.order_id = p.order_id AND r.created_at > p.created_at
          WHERE p.staff_id IS NOT NULL)
SELECT s.id, s.name, s.role, CAST(COUNT(*) AS BIGINT) AS started, CAST(COUNT(ready_event_id) AS BIGINT) AS finished,
       AVG(prep_seconds) AS average_prep_seconds
FROM pairs JOIN (SELECT DISTINCT * FROM staff_members) s ON s.id = pairs.staff_id
GROUP BY s.id, s.name, s.role
