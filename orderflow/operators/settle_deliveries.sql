-- Claimed messages settled by their earliest delivery result.
WITH r AS (SELECT notification_id, arg_min(ok, (created_at, NOT ok)) AS ok, arg_min(error, (created_at, NOT ok)) AS error,
                  MIN(created_at) AS at FROM delivery_results GROUP BY notification_id)
SELECT b.id, CASE WHEN r.ok THEN 'SENT' WHEN b.attempts >= 3 THEN 'FAILED' ELSE 'PENDING' END AS status, b.attempts,
       CASE WHEN r.ok THEN NULL ELSE r.error END AS last_error, CASE WHEN r.ok THEN r.at ELSE b.sent_at END AS sent_at
FROM outbox b JOIN r ON r.notification_id = b.id WHERE b.status = 'SENDING'
