-- Key values held by two or more distinct rows.
SELECT *, 'RESOURCE_ALREADY_EXISTS' AS error_code FROM (
SELECT 'patrons' AS table_name, 'id' AS column_name, id AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM patrons) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'food_orders' AS table_name, 'id' AS column_name, id AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM food_orders) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_lines' AS table_name, 'id' AS column_name, id AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM order_lines) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'status_log' AS table_name, 'id' AS column_name, id AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM status_log) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'staff_members' AS table_name, 'id' AS column_name, id AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM staff_members) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'outbox' AS table_name, 'id' AS column_name, id AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM outbox) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'request_keys' AS table_name, 'key' AS column_name, key AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM request_keys) WHERE key IS NOT NULL GROUP BY key HAVING COUNT(*) > 1
UNION ALL SELECT 'patrons' AS table_name, 'phone' AS column_name, phone AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM patrons) WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1
UNION ALL SELECT 'food_orders' AS table_name, 'order_number' AS column_name, order_number AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM food_orders) WHERE order_number IS NOT NULL GROUP BY order_number HAVING COUNT(*) > 1
UNION ALL SELECT 'staff_members' AS table_name, 'email' AS column_name, email AS value, CAST(COUNT(*) AS BIGINT) AS copies FROM (SELECT DISTINCT * FROM staff_members) WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
