-- A second run of the same batches: every batch key is unchanged.
SELECT 'employees' AS table_name, CAST(0 AS BIGINT) AS inserts, CAST(0 AS BIGINT) AS updates, COUNT(*) AS unchanged FROM (SELECT employee_id, branch_id, salary, join_date, resign_date FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM employee_staging WHERE load_date > DATE '2023-12-31' AND employee_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'timesheets', CAST(0 AS BIGINT), CAST(0 AS BIGINT), COUNT(*) FROM (SELECT timesheet_id, employee_id, date, checkin, checkout FROM (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM timesheet_staging WHERE load_date > DATE '2023-12-31' AND timesheet_id IS NOT NULL) WHERE rn = 1)
