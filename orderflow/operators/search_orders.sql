-- Orders whose number, customer name or phone contains 'ord-00012', ignoring case.
SELECT o.id, o.order_number, o.customer_id, o.status, o.created_at
FROM (SELECT DISTINCT * FROM food_orders) o JOIN (SELECT DISTINCT * FROM patrons) c ON c.id = o.customer_id
WHERE contains(lower(o.order_number), 'ord-00012') OR contains(lower(c.name), 'ord-00012')
   OR contains(lower(c.phone), 'ord-00012')
