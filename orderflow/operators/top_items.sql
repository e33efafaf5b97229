-- Item names ranked by quantity sold in orders that were not cancelled.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT id FROM food_orders WHERE status <> 'CANCELLED'),
per AS (SELECT item_name, SUM(CAST(quantity AS BIGINT)) AS quantity,
               SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS revenue
        FROM l WHERE order_id IN (SELECT id FROM o) GROUP BY item_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY quantity DESC, item_name) AS INTEGER) AS rank, item_name,
       CAST(quantity AS BIGINT) AS quantity, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM per ORDER BY quantity DESC, item_name LIMIT 8
