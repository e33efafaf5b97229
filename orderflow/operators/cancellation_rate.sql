-- Share of all orders that are cancelled.
SELECT COALESCE(CAST(COUNT(*) FILTER (WHERE status = 'CANCELLED') AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS cancellation_rate
FROM (SELECT DISTINCT * FROM food_orders)
