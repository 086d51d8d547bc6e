-- Employees joined to the timesheets dated inside their employment period.
SELECT e.employee_id, e.branch_id, e.salary, t.timesheet_id, t.date, t.checkin, t.checkout
FROM employee_current e
LEFT JOIN timesheet_current t
  ON e.employee_id = t.employee_id AND t.date >= e.join_date
 AND (e.resign_date IS NULL OR t.date < e.resign_date)
