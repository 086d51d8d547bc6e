-- Rows, distinct value combinations and load span per staged employee.
SELECT employee_id, COUNT(*) AS rows,
       COUNT(DISTINCT (branch_id, salary, join_date, resign_date)) AS versions,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM employee_staging WHERE employee_id IS NOT NULL GROUP BY ALL
