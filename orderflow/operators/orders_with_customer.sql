-- Orders of existing customers with the customer's details.
SELECT o.id, o.order_number, o.status, o.created_at, o.customer_id, c.name AS customer_name,
       c.phone AS customer_phone, c.email AS customer_email
FROM (SELECT DISTINCT * FROM food_orders) o JOIN (SELECT DISTINCT * FROM patrons) c ON c.id = o.customer_id
