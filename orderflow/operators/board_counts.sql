-- Board tickets per column (at most 100) and their total.
WITH s(status) AS (VALUES ('CONFIRMED'), ('PREPARING'), ('READY')),
c AS (SELECT s.status, CAST(LEAST(COUNT(o.id), 100) AS BIGINT) AS orders
      FROM s LEFT JOIN (SELECT DISTINCT * FROM food_orders) o ON o.status = s.status GROUP BY s.status)
SELECT status, orders FROM c
UNION ALL SELECT NULL, CAST(SUM(orders) AS BIGINT) FROM c
