-- Each key of the employee batch labelled insert, update or unchanged.
SELECT employee_id, change_type FROM (
  SELECT b.*, CASE WHEN s.employee_id IS NULL THEN 'insert'
              WHEN b.branch_id IS DISTINCT FROM s.branch_id OR b.salary IS DISTINCT FROM s.salary
                OR b.join_date IS DISTINCT FROM s.join_date OR b.resign_date IS DISTINCT FROM s.resign_date THEN 'update'
              ELSE 'unchanged' END AS change_type
  FROM (SELECT employee_id, branch_id, salary, join_date, resign_date FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn FROM employee_staging WHERE load_date > DATE '2023-12-31' AND employee_id IS NOT NULL) WHERE rn = 1) b LEFT JOIN employee_current s USING (employee_id))
