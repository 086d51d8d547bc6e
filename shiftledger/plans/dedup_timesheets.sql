-- The last loaded version of each timesheet, NULL key included.
SELECT timesheet_id, employee_id, date, checkin, checkout FROM (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM timesheet_staging) WHERE rn = 1
