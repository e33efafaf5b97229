-- Finished orders with lines that were added later.
WITH e AS (SELECT order_id, min(created_at) AS finished_at FROM status_log
           WHERE to_status IN ('COMPLETED', 'CANCELLED') GROUP BY order_id)
SELECT o.id AS order_id, o.status, e.finished_at,
       max(l.created_at) FILTER (l.created_at > e.finished_at) AS last_added_at,
       count(*) FILTER (l.created_at > e.finished_at) AS lines_added,
       (sum(l.quantity * l.unit_price) FILTER (l.created_at > e.finished_at))::DECIMAL(38, 2) AS amount_added,
       sum(l.quantity * l.unit_price)::DECIMAL(38, 2) AS total_amount
FROM (SELECT DISTINCT id, status FROM food_orders) o JOIN e ON e.order_id = o.id
JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = o.id
GROUP BY ALL HAVING lines_added > 0
