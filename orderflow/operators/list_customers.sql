-- First page of 20 customers, newest first.
WITH c AS (SELECT DISTINCT * FROM patrons),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC, id) AS position FROM c)
SELECT CAST(position AS BIGINT) AS position, id, name, email, phone, created_at,
       CAST((SELECT COUNT(*) FROM c) AS BIGINT) AS total,
       CAST(CEIL((SELECT COUNT(*) FROM c) / 20.0) AS BIGINT) AS total_pages
FROM r WHERE position <= 20
