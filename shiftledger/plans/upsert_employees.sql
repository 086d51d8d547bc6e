-- Stored employees after inserting or updating the batch's last arrivals.
SELECT * FROM employee_current WHERE employee_id NOT IN (SELECT employee_id FROM (SELECT employee_id, branch_id, salary, join_date, resign_date FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM employee_staging WHERE load_date > DATE '2023-12-31' AND employee_id IS NOT NULL) WHERE rn = 1)) UNION ALL SELECT employee_id, branch_id, salary, join_date, resign_date FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM employee_staging WHERE load_date > DATE '2023-12-31' AND employee_id IS NOT NULL) WHERE rn = 1
