-- Legal next statuses a KITCHEN member may set, per order.
SELECT id, status,
       CASE status WHEN 'CONFIRMED' THEN ['PREPARING'] WHEN 'PREPARING' THEN ['READY'] ELSE CAST([] AS VARCHAR[]) END AS moves
FROM (SELECT DISTINCT * FROM food_orders)
