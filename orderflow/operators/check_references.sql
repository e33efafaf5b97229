-- Rows whose reference matches no parent id.
WITH o AS (SELECT DISTINCT * FROM food_orders), l AS (SELECT DISTINCT * FROM order_lines),
e AS (SELECT DISTINCT * FROM status_log), b AS (SELECT DISTINCT * FROM outbox)
SELECT DISTINCT * FROM (
  SELECT 'food_orders' AS table_name, id, 'customer_id' AS column_name, customer_id AS value, 'RESOURCE_NOT_FOUND' AS error_code
  FROM o WHERE customer_id NOT IN (SELECT id FROM patrons)
  UNION ALL SELECT 'order_lines', id, 'order_id', order_id, 'RESOURCE_NOT_FOUND' FROM l WHERE order_id NOT IN (SELECT id FROM food_orders)
  UNION ALL SELECT 'status_log', id, 'order_id', order_id, 'RESOURCE_NOT_FOUND' FROM e WHERE order_id NOT IN (SELECT id FROM food_orders)
  UNION ALL SELECT 'outbox', id, 'order_id', order_id, 'RESOURCE_NOT_FOUND' FROM b WHERE order_id NOT IN (SELECT id FROM food_orders)
  UNION ALL SELECT 'status_log', id, 'staff_id', staff_id, 'RESOURCE_NOT_FOUND' FROM e
  WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT id FROM staff_members))
