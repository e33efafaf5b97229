-- Each ADD command priced from the menu by exact name; unknown dishes cost 0.00.
SELECT c.seq, c.item_name, CAST(COALESCE(m.unit_price, 0) AS DECIMAL(10,2)) AS menu_price, m.diet,
       COALESCE(c.unit_price <> COALESCE(m.unit_price, 0), true) AS differs
FROM line_commands c LEFT JOIN menu_dishes m ON m.item_name = c.item_name WHERE c.action = 'ADD'
