-- The largest number of employees at work in one minute, counted minute by minute.
WITH shifts AS (
  SELECT e.branch_id, e.employee_id, t.date, t.checkin // 60 AS a, t.checkout // 60 AS b
  FROM employee_current e JOIN timesheet_current t USING (employee_id)
  WHERE e.branch_id IS NOT NULL AND t.date >= e.join_date AND (e.resign_date IS NULL OR t.date < e.resign_date)
    AND t.checkin // 60 < t.checkout // 60),
minutes AS (SELECT branch_id, date, employee_id, unnest(range(a, b)) AS m FROM shifts),
people AS (SELECT branch_id, date, m, count(DISTINCT employee_id) AS n FROM minutes GROUP BY ALL),
peaks AS (SELECT branch_id, date, max(n) AS n FROM people GROUP BY ALL)
SELECT branch_id, date, n AS peak_employees, CAST(min(m) AS INTEGER) AS peak_start, CAST(count(*) AS INTEGER) AS peak_minutes
FROM people JOIN peaks USING (branch_id, date, n)
GROUP BY ALL
