-- Seconds in status, share of target, lateness and age band at 2026-12-31 16:30 UTC.
WITH o AS (SELECT DISTINCT * FROM food_orders),
a AS (SELECT id, status,
             CAST(GREATEST(FLOOR((epoch_us(TIMESTAMPTZ '2026-12-31 16:30:00+00') - epoch_us(updated_at)) / 1000000.0), 0) AS BIGINT) AS secs,
             CAST(CASE status WHEN 'CONFIRMED' THEN 300 WHEN 'PREPARING' THEN 1200 WHEN 'READY' THEN 600 ELSE 0 END AS INTEGER) AS target,
             FLOOR((epoch_us(TIMESTAMPTZ '2026-12-31 16:30:00+00') - epoch_us(created_at)) / 60000000.0) AS m
      FROM o)
SELECT id, status, secs AS seconds_in_status, target AS target_seconds,
       CASE WHEN target > 0 THEN LEAST(100.0, secs * 100.0 / target) END AS target_pct,
       (target > 0 AND secs > target) AS is_late,
       CASE WHEN m < 1 THEN 'just now' WHEN m < 60 THEN 'minutes' WHEN m < 1440 THEN 'hours' ELSE 'days' END AS age_band
FROM a
