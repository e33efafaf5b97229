-- The 50 newest outbox messages without claim times.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, id, order_id, channel,
       recipient, body, status, attempts, last_error, created_at, sent_at
FROM outbox ORDER BY created_at DESC, id DESC LIMIT 50
