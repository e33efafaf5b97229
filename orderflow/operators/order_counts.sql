-- All orders and those since local midnight of 2026-12-31 in Asia/Kolkata.
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-12-30 18:30:00+00') AS BIGINT) AS today_orders
FROM (SELECT DISTINCT * FROM food_orders)
