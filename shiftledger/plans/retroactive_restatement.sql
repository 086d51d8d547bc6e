-- Updated employees with the columns that changed and their paid months before and after.
WITH b AS (SELECT CAST(date_trunc('month', max(date)) AS DATE) AS e FROM timesheet_current),
batch AS (
  SELECT employee_id, branch_id, salary, join_date, resign_date FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS rn
    FROM employee_staging WHERE load_date > DATE '2023-12-31' AND employee_id IS NOT NULL) WHERE rn = 1),
upd AS (
  SELECT n.*, s.branch_id AS ob, s.salary AS os, s.join_date AS oj, s.resign_date AS orr
  FROM batch n JOIN employee_current s USING (employee_id)
  WHERE n.branch_id IS DISTINCT FROM s.branch_id OR n.salary IS DISTINCT FROM s.salary
     OR n.join_date IS DISTINCT FROM s.join_date OR n.resign_date IS DISTINCT FROM s.resign_date)
SELECT employee_id,
       concat_ws(',', CASE WHEN branch_id IS DISTINCT FROM ob THEN 'branch_id' END,
                      CASE WHEN salary IS DISTINCT FROM os THEN 'salary' END,
                      CASE WHEN join_date IS DISTINCT FROM oj THEN 'join_date' END,
                      CASE WHEN resign_date IS DISTINCT FROM orr THEN 'resign_date' END) AS changed_columns,
       CAST(COALESCE(len(generate_series(CAST(date_trunc('month', oj) AS DATE), COALESCE(CAST(date_trunc('month', orr) AS DATE), b.e), INTERVAL 1 MONTH)), 0) AS BIGINT) AS old_months,
       CAST(COALESCE(len(generate_series(CAST(date_trunc('month', join_date) AS DATE), COALESCE(CAST(date_trunc('month', resign_date) AS DATE), b.e), INTERVAL 1 MONTH)), 0) AS BIGINT) AS new_months
FROM upd, b
