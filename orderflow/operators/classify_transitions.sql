-- Each logged change labelled NOOP, LEGAL or ILLEGAL with the legal moves from its start.
WITH e AS (SELECT DISTINCT * FROM status_log WHERE from_status IS NOT NULL),
m AS (SELECT *, CASE from_status WHEN 'CONFIRMED' THEN ['PREPARING', 'CANCELLED'] WHEN 'PREPARING' THEN ['READY', 'CANCELLED']
                                 WHEN 'READY' THEN ['COMPLETED', 'CANCELLED'] ELSE CAST([] AS VARCHAR[]) END AS allowed FROM e)
SELECT id, from_status, to_status,
       CASE WHEN to_status = from_status THEN 'NOOP' WHEN list_contains(allowed, to_status) THEN 'LEGAL' ELSE 'ILLEGAL' END AS verdict,
       allowed
FROM m
