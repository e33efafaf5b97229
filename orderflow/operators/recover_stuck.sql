-- SENDING messages claimed more than 60 seconds before 2026-12-31 16:30 UTC.
SELECT id, 'PENDING' AS status, attempts, claimed_at FROM outbox
WHERE status = 'SENDING' AND claimed_at < TIMESTAMPTZ '2026-12-31 16:30:00+00' - INTERVAL 60 SECOND
