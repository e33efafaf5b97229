-- Every three successive characters of the searched fields, with the orders and customers that have them.
WITH p AS (SELECT DISTINCT * FROM patrons),
o AS (SELECT DISTINCT * FROM food_orders),
fields AS (
    SELECT 'c' AS kind, id, lower(unnest([name, email, phone])) AS field FROM p
    UNION ALL
    SELECT 'o', o.id, lower(unnest([o.order_number, p.name, p.phone])) FROM o JOIN p ON o.customer_id = p.id
),
pieces AS (
    SELECT DISTINCT kind, id, substring(field, i::BIGINT, 3) AS piece
    FROM (SELECT kind, id, field, unnest(range(1, length(field) - 1)) AS i FROM fields WHERE length(field) >= 3)
)
SELECT piece, count(*) FILTER (WHERE kind = 'o') AS orders, count(*) FILTER (WHERE kind = 'c') AS customers
FROM pieces GROUP BY piece
