-- Staged files with a line loaded more than once.
SELECT source, file_name, lines, rows - lines AS extra_rows FROM (
  SELECT 'employees' AS source, file_name, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS lines FROM employee_staging GROUP BY ALL
  UNION ALL
  SELECT 'timesheets' AS source, file_name, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS lines FROM timesheet_staging GROUP BY ALL)
WHERE rows > lines
