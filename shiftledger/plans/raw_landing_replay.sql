-- Employees as of load day 2020-06-30: the last arrival of each key up to that day.
SELECT employee_id, branch_id, salary, join_date, resign_date FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn
  FROM employee_staging WHERE load_date <= DATE '2020-06-30' AND employee_id IS NOT NULL)
WHERE rn = 1
