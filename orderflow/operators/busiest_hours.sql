-- The three local hours with the most orders, earlier hour first on a tie.
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
per AS (SELECT hour(timezone('Asia/Kolkata', created_at)) AS hour, COUNT(*) AS orders
        FROM (SELECT DISTINCT * FROM food_orders) GROUP BY 1),
prof AS (SELECT h.hour, CAST(COALESCE(per.orders, 0) AS BIGINT) AS orders FROM h LEFT JOIN per ON per.hour = h.hour)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, hour) AS INTEGER) AS rank, hour, orders
FROM prof ORDER BY orders DESC, hour LIMIT 3
