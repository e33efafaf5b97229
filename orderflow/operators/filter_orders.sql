-- Orders with status READY.
SELECT id, order_number, customer_id, status, created_at, updated_at
FROM (SELECT DISTINCT * FROM food_orders) WHERE status = 'READY'
