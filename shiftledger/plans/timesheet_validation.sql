-- Each stored timesheet with its first data-quality issue.
SELECT t.timesheet_id, t.employee_id, t.date,
  CASE WHEN e.employee_id IS NULL THEN 'unknown_employee'
       WHEN e.join_date IS NULL THEN 'no_join_date'
       WHEN t.date < e.join_date THEN 'before_join'
       WHEN e.resign_date IS NOT NULL AND t.date >= e.resign_date THEN 'on_or_after_resign'
       WHEN t.checkin IS NULL OR t.checkout IS NULL THEN 'missing_punch'
       WHEN t.checkin // 60 > t.checkout // 60 THEN 'inverted'
       WHEN t.checkin // 60 = t.checkout // 60 THEN 'same_minute'
       WHEN t.checkout // 60 - t.checkin // 60 > 720 THEN 'over_12h' END AS issue
FROM timesheet_current t LEFT JOIN employee_current e ON e.employee_id = t.employee_id
