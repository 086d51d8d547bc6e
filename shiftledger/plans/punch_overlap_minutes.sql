-- Per employee-day: summed interval minutes and the minutes of their union, where they differ.
WITH iv AS (
  SELECT employee_id, date, checkin // 60 AS a, checkout // 60 AS b FROM timesheet_current
  WHERE checkin IS NOT NULL AND checkout IS NOT NULL AND checkin // 60 < checkout // 60),
minutes AS (SELECT employee_id, date, unnest(range(a, b)) AS m FROM iv),
u AS (SELECT employee_id, date, COUNT(DISTINCT m) AS union_minutes FROM minutes GROUP BY ALL),
s AS (SELECT employee_id, date, SUM(b - a) AS summed_minutes FROM iv GROUP BY ALL)
SELECT s.employee_id, s.date, CAST(s.summed_minutes AS BIGINT) AS summed_minutes, CAST(u.union_minutes AS BIGINT) AS union_minutes
FROM s JOIN u ON s.employee_id IS NOT DISTINCT FROM u.employee_id AND s.date IS NOT DISTINCT FROM u.date
WHERE s.summed_minutes > u.union_minutes
