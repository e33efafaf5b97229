-- Every integrity and validity finding with the stored rows carrying the value.
WITH f AS (
SELECT 'patrons' AS table_name, 'id' AS column_name, id AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM patrons) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION
SELECT 'food_orders' AS table_name, 'id' AS column_name, id AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM food_orders) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION
SELECT 'order_lines' AS table_name, 'id' AS column_name, id AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM order_lines) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION
SELECT 'status_log' AS table_name, 'id' AS column_name, id AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM status_log) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION
SELECT 'staff_members' AS table_name, 'id' AS column_name, id AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM staff_members) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION
SELECT 'outbox' AS table_name, 'id' AS column_name, id AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM outbox) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION
SELECT 'request_keys' AS table_name, 'key' AS column_name, key AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM request_keys) WHERE key IS NOT NULL GROUP BY key HAVING COUNT(*) > 1
UNION
SELECT 'patrons' AS table_name, 'phone' AS column_name, phone AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM patrons) WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1
UNION
SELECT 'food_orders' AS table_name, 'order_number' AS column_name, order_number AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM food_orders) WHERE order_number IS NOT NULL GROUP BY order_number HAVING COUNT(*) > 1
UNION
SELECT 'staff_members' AS table_name, 'email' AS column_name, email AS value, 'RESOURCE_ALREADY_EXISTS' AS error_code
  FROM (SELECT DISTINCT * FROM staff_members) WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION
SELECT DISTINCT 'food_orders', 'customer_id', customer_id, 'RESOURCE_NOT_FOUND' FROM food_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM patrons WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'order_lines', 'order_id', order_id, 'RESOURCE_NOT_FOUND' FROM order_lines
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM food_orders WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'status_log', 'order_id', order_id, 'RESOURCE_NOT_FOUND' FROM status_log
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM food_orders WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'outbox', 'order_id', order_id, 'RESOURCE_NOT_FOUND' FROM outbox
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM food_orders WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'status_log', 'staff_id', staff_id, 'RESOURCE_NOT_FOUND' FROM status_log
  WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT id FROM staff_members WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'patrons', 'id', id, 'VALIDATION_FAILED' FROM patrons
  WHERE (length(regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) < 1 OR length(regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 120 OR name IS NULL) OR (length(regexp_replace(phone, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) < 1 OR length(regexp_replace(phone, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 30 OR phone IS NULL) OR (email IS NOT NULL AND NOT COALESCE((length(email) <= 160 AND regexp_full_match(email, '^[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$')), false))
UNION
SELECT DISTINCT 'staff_members', 'id', id, 'VALIDATION_FAILED' FROM staff_members
  WHERE COALESCE(length(regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) < 1, true) OR NOT COALESCE((length(email) <= 160 AND regexp_full_match(email, '^[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$')), false)
     OR NOT COALESCE(role IN ('ADMIN', 'MANAGER', 'SERVICE', 'KITCHEN'), false)
),
c AS (
SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, customer_id AS value, COUNT(*) AS n FROM food_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'food_orders' AS table_name, 'id' AS column_name, id AS value, COUNT(*) AS n FROM food_orders WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'food_orders' AS table_name, 'order_number' AS column_name, order_number AS value, COUNT(*) AS n FROM food_orders WHERE order_number IS NOT NULL GROUP BY order_number
UNION ALL
SELECT 'order_lines' AS table_name, 'id' AS column_name, id AS value, COUNT(*) AS n FROM order_lines WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, order_id AS value, COUNT(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
UNION ALL
SELECT 'outbox' AS table_name, 'id' AS column_name, id AS value, COUNT(*) AS n FROM outbox WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'outbox' AS table_name, 'order_id' AS column_name, order_id AS value, COUNT(*) AS n FROM outbox WHERE order_id IS NOT NULL GROUP BY order_id
UNION ALL
SELECT 'patrons' AS table_name, 'id' AS column_name, id AS value, COUNT(*) AS n FROM patrons WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'patrons' AS table_name, 'phone' AS column_name, phone AS value, COUNT(*) AS n FROM patrons WHERE phone IS NOT NULL GROUP BY phone
UNION ALL
SELECT 'request_keys' AS table_name, 'key' AS column_name, key AS value, COUNT(*) AS n FROM request_keys WHERE key IS NOT NULL GROUP BY key
UNION ALL
SELECT 'staff_members' AS table_name, 'email' AS column_name, email AS value, COUNT(*) AS n FROM staff_members WHERE email IS NOT NULL GROUP BY email
UNION ALL
SELECT 'staff_members' AS table_name, 'id' AS column_name, id AS value, COUNT(*) AS n FROM staff_members WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'status_log' AS table_name, 'id' AS column_name, id AS value, COUNT(*) AS n FROM status_log WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'status_log' AS table_name, 'order_id' AS column_name, order_id AS value, COUNT(*) AS n FROM status_log WHERE order_id IS NOT NULL GROUP BY order_id
UNION ALL
SELECT 'status_log' AS table_name, 'staff_id' AS column_name, staff_id AS value, COUNT(*) AS n FROM status_log WHERE staff_id IS NOT NULL GROUP BY staff_id
)
SELECT f.table_name, f.column_name, f.value, f.error_code, CAST(c.n AS BIGINT) AS row_count
FROM f JOIN c USING (table_name, column_name, value)
