-- Timesheet batch rows that change a stored row.
SELECT timesheet_id, employee_id, date, checkin, checkout FROM (
  SELECT b.*, CASE WHEN s.timesheet_id IS NULL THEN 'insert'
              WHEN b.employee_id IS DISTINCT FROM s.employee_id OR b.date IS DISTINCT FROM s.date
                OR b.checkin IS DISTINCT FROM s.checkin OR b.checkout IS DISTINCT FROM s.checkout THEN 'update'
              ELSE 'unchanged' END AS change_type
  FROM (SELECT timesheet_id, employee_id, date, checkin, checkout FROM (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM timesheet_staging WHERE load_date > DATE '2023-12-31' AND timesheet_id IS NOT NULL) WHERE rn = 1) b LEFT JOIN timesheet_current s USING (timesheet_id))
WHERE change_type = 'update'
