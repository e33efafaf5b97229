-- Each line's total, null beyond decimal(10,2).
SELECT id, order_id, TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS total_price
FROM (SELECT DISTINCT * FROM order_lines)
