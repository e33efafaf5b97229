-- Mean preparation seconds over all finished pairs.
WITH e AS (SELECT DISTINCT * FROM status_log),
p AS (SELECT * FROM e WHERE to_status = 'PREPARING'),
r AS (SELECT * FROM e WHERE to_status = 'READY')
SELECT AVG((epoch_us(r.created_at) - epoch_us(p.created_at)) / 1000000.0) AS average_prep_seconds
FROM p JOIN r ON r.order_id = p.order_id AND r.created_at > p.created_at
