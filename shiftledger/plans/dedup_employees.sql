-- The last loaded version of each employee, NULL key included.
SELECT employee_id, branch_id, salary, join_date, resign_date FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM employee_staging) WHERE rn = 1
