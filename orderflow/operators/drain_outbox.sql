-- One outbox cycle at 2026-12-31 16:30 UTC: settle reported deliveries, recover stuck claims, claim 20.
WITH r AS (
  SELECT notification_id, arg_min(ok, (created_at, NOT ok)) AS ok, arg_min(error, (created_at, NOT ok)) AS error,
         MIN(created_at) AS first_at
  FROM delivery_results GROUP BY notification_id),
s AS (
  SELECT b.id, b.created_at, b.claimed_at, b.attempts,
         (b.status = 'SENDING' AND r.notification_id IS NOT NULL) AS hit, r.ok, r.error, r.first_at,
         b.status, b.last_error, b.sent_at
  FROM outbox b LEFT JOIN r ON r.notification_id = b.id),
settled AS (
  SELECT id, created_at, claimed_at, attempts,
         CASE WHEN hit THEN (CASE WHEN ok THEN 'SENT' WHEN attempts >= 3 THEN 'FAILED' ELSE 'PENDING' END)
              ELSE status END AS status,
         CASE WHEN hit THEN (CASE WHEN ok THEN NULL ELSE error END) ELSE last_error END AS last_error,
         CASE WHEN hit AND ok THEN first_at ELSE sent_at END AS sent_at
  FROM s),
recovered AS (
  SELECT id, created_at, claimed_at, attempts, last_error, sent_at,
         CASE WHEN status = 'SENDING' AND claimed_at < TIMESTAMPTZ '2026-12-31 16:30:00+00' - INTERVAL 60 SECOND
              THEN 'PENDING' ELSE status END AS status
  FROM settled),
claimed AS (SELECT id FROM recovered WHERE status = 'PENDING' ORDER BY created_at, id LIMIT 20)
SELECT v.id,
       CASE WHEN c.id IS NOT NULL THEN 'SENDING' ELSE v.status END AS status,
       CASE WHEN c.id IS NOT NULL THEN v.attempts + 1 ELSE v.attempts END AS attempts,
       v.last_error,
       CASE WHEN c.id IS NOT NULL THEN TIMESTAMPTZ '2026-12-31 16:30:00+00' ELSE v.claimed_at END AS claimed_at,
       v.sent_at
FROM recovered v LEFT JOIN claimed c ON c.id = v.id
