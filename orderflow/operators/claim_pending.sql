-- The 20 oldest PENDING messages claimed at 2026-12-31 16:30 UTC.
SELECT id, 'SENDING' AS status, attempts + 1 AS attempts, TIMESTAMPTZ '2026-12-31 16:30:00+00' AS claimed_at
FROM outbox WHERE status = 'PENDING' ORDER BY created_at, id LIMIT 20
