-- Customers whose name, email or phone contains '9001', ignoring case.
SELECT id, name, email, phone, created_at, updated_at FROM (SELECT DISTINCT * FROM patrons)
WHERE contains(lower(name), '9001') OR COALESCE(contains(lower(email), '9001'), false)
   OR contains(lower(phone), '9001')
