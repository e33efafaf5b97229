-- Mean daily non-cancelled orders over the 7 local days ending 2026-12-31.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-12-25', DATE '2026-12-31', INTERVAL 1 DAY) g(d)),
per AS (SELECT CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS day, COUNT(*) AS orders
        FROM (SELECT DISTINCT * FROM food_orders) WHERE status <> 'CANCELLED' GROUP BY 1)
SELECT AVG(CAST(COALESCE(per.orders, 0) AS DOUBLE)) AS average_orders FROM days LEFT JOIN per ON per.day = days.day
