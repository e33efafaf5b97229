WITH may(role, status) AS (
    SELECT r, s FROM (VALUES ('ADMIN'), ('MANAGER')) a(r),
        (VALUES ('CONFIRMED'), ('PREPARING'), ('READY'), ('COMPLETED'), ('CANCELLED')) b(s)
    UNION ALL VALUES ('KITCHEN', 'PREPARING'), ('KITCHEN', 'READY'), ('SERVICE', 'COMPLETED')),
acts AS (
    SELECT staff_id, created_at, to_status, true AS done FROM (SELECT DISTINCT * FROM status_log)
    WHERE from_status IS NOT NULL AND staff_id IS NOT NULL
    UNION ALL
    SELECT c.staff_id, c.created_at, c.to_status, false FROM status_commands c
    LEFT JOIN staff_members s ON s.id = c.staff_id
    WHERE s.id IS NULL OR (c.to_status IN (SELECT status FROM may)
        AND NOT EXISTS (SELECT 1 FROM may m WHERE m.role = s.role AND m.status = c.to_status)))
SELECT a.staff_id, (a.created_at AT TIME ZONE 'Asia/Kolkata')::DATE AS day, s.name, s.role,
       count(*) FILTER (done) AS changes,
       count(*) FILTER (done AND to_status = 'PREPARING') AS preparing,
       count(*) FILTER (done AND to_status = 'READY') AS ready,
       count(*) FILTER (done AND to_status = 'COMPLETED') AS completed,
       count(*) FILTER (done AND to_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (done AND NOT coalesce((s.role, a.to_status) IN (SELECT (role, status) FROM may), false))
           AS outside_role,
       count(*) FILTER (NOT done) AS refused
FROM acts a LEFT JOIN staff_members s ON s.id = a.staff_id
GROUP BY a.staff_id, day, s.name, s.role
