-- Every change of an employee's salary in arrival order.
WITH s AS (SELECT DISTINCT ON (file_name, line_no) * FROM employee_staging WHERE employee_id IS NOT NULL AND salary IS NOT NULL),
o AS (SELECT *, lag(salary) OVER (PARTITION BY employee_id ORDER BY load_date, file_name, line_no) AS old_salary FROM s)
SELECT employee_id, load_date, old_salary, salary AS new_salary,
       100.0 * (salary - old_salary) / old_salary AS change_pct
FROM o WHERE old_salary IS NOT NULL AND old_salary <> salary
