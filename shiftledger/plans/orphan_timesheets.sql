-- Timesheets of employee ids without an employee row, per id.
SELECT t.employee_id, COUNT(*) AS timesheets, min(t.date) AS first_date, max(t.date) AS last_date
FROM timesheet_current t
WHERE NOT EXISTS (SELECT 1 FROM employee_current e WHERE e.employee_id = t.employee_id)
GROUP BY ALL
