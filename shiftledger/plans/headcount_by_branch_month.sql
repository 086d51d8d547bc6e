-- Paid headcount, joiners and leavers per branch and month over the paid months.
WITH b AS (SELECT CAST(date_trunc('month', max(date)) AS DATE) AS e FROM timesheet_current),
act AS (
  SELECT employee_id, branch_id, join_date, resign_date, CAST(m AS DATE) AS month_start FROM (
    SELECT employee_id, branch_id, join_date, resign_date,
           unnest(generate_series(CAST(date_trunc('month', join_date) AS DATE),
                                  COALESCE(CAST(date_trunc('month', resign_date) AS DATE), b.e),
                                  INTERVAL 1 MONTH)) AS m
    FROM employee_current, b WHERE join_date IS NOT NULL))
SELECT branch_id, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       COUNT(DISTINCT employee_id) AS headcount,
       COUNT(DISTINCT employee_id) FILTER (WHERE CAST(date_trunc('month', join_date) AS DATE) = month_start) AS joiners,
       COUNT(DISTINCT employee_id) FILTER (WHERE CAST(date_trunc('month', resign_date) AS DATE) = month_start) AS leavers
FROM act GROUP BY ALL
