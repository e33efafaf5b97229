-- Each order's status history numbered from 1, without the staff member.
WITH e AS (SELECT DISTINCT * FROM status_log WHERE order_id IN (SELECT id FROM food_orders))
SELECT order_id, CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY created_at, id) AS INTEGER) AS position,
       id, from_status, to_status, created_at
FROM e
