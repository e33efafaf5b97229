-- Orders per current status, all five in lifecycle order.
SELECT s.status, CAST(s.position AS INTEGER) AS position, CAST(COUNT(o.id) AS BIGINT) AS orders
FROM (VALUES ('CONFIRMED', 1), ('PREPARING', 2), ('READY', 3), ('COMPLETED', 4), ('CANCELLED', 5)) s(status, position)
LEFT JOIN (SELECT DISTINCT * FROM food_orders) o ON o.status = s.status
GROUP BY s.status, s.position
