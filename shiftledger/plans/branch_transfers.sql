-- Moves between branches per year of load and pair of branches.
WITH o AS (
  SELECT employee_id, load_date, branch_id,
         lag(branch_id) OVER (PARTITION BY employee_id ORDER BY load_date, file_name, line_no) AS from_branch
  FROM employee_staging WHERE employee_id IS NOT NULL AND branch_id IS NOT NULL)
SELECT CAST(year(load_date) AS INTEGER) AS year, from_branch, branch_id AS to_branch,
       COUNT(*) AS transfers, COUNT(DISTINCT employee_id) AS employees
FROM o WHERE from_branch IS NOT NULL AND from_branch <> branch_id GROUP BY ALL
