-- Inserts, updates and unchanged batch keys per table, and whether the mart is rebuilt.
WITH c AS (
  SELECT 'employees' AS table_name, change_type FROM (SELECT b.*, CASE WHEN s.employee_id IS NULL THEN 'insert'
              WHEN b.branch_id IS DISTINCT FROM s.branch_id OR b.salary IS DISTINCT FROM s.salary
                OR b.join_date IS DISTINCT FROM s.join_date OR b.resign_date IS DISTINCT FROM s.resign_date THEN 'update'
              ELSE 'unchanged' END AS change_type
  FROM (SELECT employee_id, branch_id, salary, join_date, resign_date FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM employee_staging WHERE load_date > DATE '2023-12-31' AND employee_id IS NOT NULL) WHERE rn = 1) b LEFT JOIN employee_current s USING (employee_id))
  UNION ALL
  SELECT 'timesheets' AS table_name, change_type FROM (SELECT b.*, CASE WHEN s.timesheet_id IS NULL THEN 'insert'
              WHEN b.employee_id IS DISTINCT FROM s.employee_id OR b.date IS DISTINCT FROM s.date
                OR b.checkin IS DISTINCT FROM s.checkin OR b.checkout IS DISTINCT FROM s.checkout THEN 'update'
              ELSE 'unchanged' END AS change_type
  FROM (SELECT timesheet_id, employee_id, date, checkin, checkout FROM (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM timesheet_staging WHERE load_date > DATE '2023-12-31' AND timesheet_id IS NOT NULL) WHERE rn = 1) b LEFT JOIN timesheet_current s USING (timesheet_id))),
n AS (
  SELECT table_name, COUNT(*) FILTER (WHERE change_type = 'insert') AS inserts,
         COUNT(*) FILTER (WHERE change_type = 'update') AS updates,
         COUNT(*) FILTER (WHERE change_type = 'unchanged') AS unchanged
  FROM c GROUP BY table_name)
SELECT table_name, inserts, updates, unchanged, (SELECT SUM(inserts + updates) FROM n) > 0 AS rebuild FROM n
