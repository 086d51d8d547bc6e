-- Worked hours per branch and month over valid timesheets.
SELECT e.branch_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       CAST(SUM(CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 ELSE checkout // 60 - checkin // 60 END) AS DOUBLE) / 60.0 AS total_hours_per_branch
FROM employee_current e
JOIN timesheet_current t
  ON e.employee_id = t.employee_id AND t.date >= e.join_date
 AND (e.resign_date IS NULL OR t.date < e.resign_date)
GROUP BY ALL
