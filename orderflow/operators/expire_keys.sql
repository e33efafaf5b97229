-- Idempotency keys no older than 24 hours at 2026-12-31 16:30 UTC.
SELECT * FROM request_keys WHERE created_at >= TIMESTAMPTZ '2026-12-31 16:30:00+00' - INTERVAL 24 HOUR
