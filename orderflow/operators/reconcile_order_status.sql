-- Orders whose status or updated_at disagrees with their last logged event.
WITH e AS (SELECT DISTINCT * FROM status_log),
last AS (SELECT order_id, arg_max(to_status, (created_at, CASE to_status WHEN 'CONFIRMED' THEN 1 WHEN 'PREPARING' THEN 2
           WHEN 'READY' THEN 3 WHEN 'COMPLETED' THEN 4 WHEN 'CANCELLED' THEN 5 ELSE 0 END)) AS logged_status,
           MAX(created_at) AS logged_at FROM e GROUP BY order_id)
SELECT o.id, o.status, last.logged_status, o.updated_at, last.logged_at
FROM (SELECT DISTINCT * FROM food_orders) o JOIN last ON last.order_id = o.id
WHERE o.status IS DISTINCT FROM last.logged_status OR o.updated_at IS DISTINCT FROM last.logged_at
