-- Every order ever placed by local hour of day in Asia/Kolkata.
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
per AS (SELECT hour(timezone('Asia/Kolkata', created_at)) AS hour, COUNT(*) AS orders
        FROM (SELECT DISTINCT * FROM food_orders) GROUP BY 1)
SELECT h.hour, CAST(COALESCE(per.orders, 0) AS BIGINT) AS orders FROM h LEFT JOIN per ON per.hour = h.hour
