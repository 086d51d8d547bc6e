-- Type-2 history: each version of an employee with the load days it was current.
WITH s AS (SELECT DISTINCT ON (file_name, line_no) * FROM employee_staging WHERE employee_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(branch_id) OVER w AS pb, lag(salary) OVER w AS ps, lag(join_date) OVER w AS pj, lag(resign_date) OVER w AS pr
  FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY load_date, file_name, line_no)),
v AS (
  SELECT * FROM o
  WHERE rn = 1 OR pb IS DISTINCT FROM branch_id OR ps IS DISTINCT FROM salary
     OR pj IS DISTINCT FROM join_date OR pr IS DISTINCT FROM resign_date)
SELECT employee_id, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY employee_id ORDER BY load_date, file_name, line_no) AS valid_to,
       branch_id, salary, join_date, resign_date,
       lead(load_date) OVER (PARTITION BY employee_id ORDER BY load_date, file_name, line_no) IS NULL AS is_current
FROM v
