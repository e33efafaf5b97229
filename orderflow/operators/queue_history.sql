WITH e AS (
    SELECT order_id, to_status, created_at,
           lead(created_at) OVER (PARTITION BY order_id ORDER BY created_at,
               list_position(['CONFIRMED', 'PREPARING', 'READY', 'COMPLETED', 'CANCELLED'], to_status)) AS left_at
    FROM (SELECT DISTINCT * FROM status_log)
    WHERE to_status IN ('CONFIRMED', 'PREPARING', 'READY', 'COMPLETED', 'CANCELLED')),
hours AS (
    SELECT h AS hour_start FROM (SELECT min(created_at) AS first FROM e) f,
        generate_series(TIMESTAMPTZ '2020-01-01 00:30:00+00', TIMESTAMPTZ '2026-12-31 16:30:00+00', INTERVAL 1 HOUR) g(h)
    WHERE h >= f.first)
SELECT hour_start,
       count(*) FILTER (to_status = 'CONFIRMED') AS confirmed,
       count(*) FILTER (to_status = 'PREPARING') AS preparing,
       count(*) FILTER (to_status = 'READY') AS ready
FROM hours LEFT JOIN e ON e.created_at <= hour_start AND (e.left_at IS NULL OR e.left_at > hour_start)
GROUP BY hour_start
