-- The newest 100 open orders per active status, with the next move.
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE status IN ('CONFIRMED', 'PREPARING', 'READY')),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY status ORDER BY created_at DESC, length(order_number) DESC,
                                   order_number DESC, id) AS position FROM o)
SELECT status, CAST(position AS INTEGER) AS position, id, order_number, created_at,
       CASE status WHEN 'CONFIRMED' THEN 'PREPARING' WHEN 'PREPARING' THEN 'READY' ELSE 'COMPLETED' END AS next_status
FROM r WHERE position <= 100
