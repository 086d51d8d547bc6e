-- Stored timesheets after inserting or updating the batch's last arrivals.
SELECT * FROM timesheet_current WHERE timesheet_id NOT IN (SELECT timesheet_id FROM (SELECT timesheet_id, employee_id, date, checkin, checkout FROM (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM timesheet_staging WHERE load_date > DATE '2023-12-31' AND timesheet_id IS NOT NULL) WHERE rn = 1)) UNION ALL SELECT timesheet_id, employee_id, date, checkin, checkout FROM (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM timesheet_staging WHERE load_date > DATE '2023-12-31' AND timesheet_id IS NOT NULL) WHERE rn = 1
