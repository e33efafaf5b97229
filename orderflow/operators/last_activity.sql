-- Orders with updated_at reset to their latest logged event.
WITH m AS (SELECT order_id, MAX(created_at) AS latest FROM status_log GROUP BY order_id)
SELECT o.id, o.order_number, o.customer_id, o.status, o.created_at, COALESCE(m.latest, o.updated_at) AS updated_at
FROM (SELECT DISTINCT * FROM food_orders) o LEFT JOIN m ON m.order_id = o.id
