-- Each employee expanded into the month starts they are paid for.
WITH b AS (SELECT CAST(date_trunc('month', max(date)) AS DATE) AS e FROM timesheet_current)
SELECT employee_id, branch_id, salary, CAST(m AS DATE) AS month_start
FROM (
  SELECT employee_id, branch_id, salary,
         unnest(generate_series(CAST(date_trunc('month', join_date) AS DATE),
                                COALESCE(CAST(date_trunc('month', resign_date) AS DATE), b.e),
                                INTERVAL 1 MONTH)) AS m
  FROM employee_current, b
  WHERE join_date IS NOT NULL)
