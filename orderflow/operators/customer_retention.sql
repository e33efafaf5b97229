-- Orders and revenue by the month of a customer's first order and the months since.
WITH o AS (
    SELECT DISTINCT id, customer_id, date_trunc('month', (created_at AT TIME ZONE 'Asia/Kolkata')::DATE) AS month
    FROM food_orders WHERE status <> 'CANCELLED'
),
l AS (SELECT order_id, sum(quantity * unit_price) AS amount
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
f AS (SELECT customer_id, min(month) AS first FROM o GROUP BY customer_id)
SELECT strftime(f.first, '%Y-%m') AS cohort, datediff('month', f.first, o.month)::INT AS months_later,
       (SELECT count(*) FROM f g WHERE g.first = f.first) AS cohort_size,
       count(DISTINCT o.customer_id) AS active, count(*) AS orders,
       coalesce(sum(l.amount), 0)::DECIMAL(38, 2) AS revenue
FROM o JOIN f USING (customer_id) LEFT JOIN l ON l.order_id = o.id
GROUP BY f.first, o.month
