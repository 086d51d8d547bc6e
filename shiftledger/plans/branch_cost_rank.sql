-- Branches ranked by cost per hour within each month, most expensive first.
WITH m AS (
WITH emp AS (SELECT employee_id, branch_id, salary, join_date, resign_date FROM employee_current),
ts AS (SELECT timesheet_id, employee_id, date, checkin, checkout FROM timesheet_current),
b AS (
  SELECT CAST(date_trunc('month', min(date)) AS DATE) AS s, CAST(date_trunc('month', max(date)) AS DATE) AS e FROM ts),
day_minutes AS (SELECT employee_id, date, CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 ELSE checkout // 60 - checkin // 60 END AS mins FROM ts),
hours AS (
  SELECT e.branch_id, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
         SUM(d.mins) AS mins
  FROM emp e JOIN day_minutes d
    ON e.employee_id = d.employee_id AND d.date >= e.join_date
   AND (e.resign_date IS NULL OR d.date < e.resign_date)
  WHERE e.branch_id IS NOT NULL
  GROUP BY ALL),
active AS (
  SELECT branch_id, salary, CAST(m AS DATE) AS month_start FROM (
    SELECT branch_id, salary,
           unnest(generate_series(CAST(date_trunc('month', join_date) AS DATE),
                                  COALESCE(CAST(date_trunc('month', resign_date) AS DATE), b.e),
                                  INTERVAL 1 MONTH)) AS m
    FROM emp, b WHERE join_date IS NOT NULL)),
pay AS (
  SELECT a.branch_id, CAST(year(a.month_start) AS INTEGER) AS year, CAST(month(a.month_start) AS INTEGER) AS month,
         CAST(COALESCE(SUM(a.salary), 0) AS BIGINT) AS total_salary_per_month
  FROM active a, b
  WHERE a.month_start BETWEEN b.s AND b.e AND a.branch_id IS NOT NULL
  GROUP BY ALL)
SELECT p.branch_id, p.year, p.month, p.total_salary_per_month,
       CAST(COALESCE(h.mins, 0) AS DOUBLE) / 60.0 AS total_hours_per_branch,
       CASE WHEN COALESCE(h.mins, 0) > 0 THEN p.total_salary_per_month / (CAST(h.mins AS DOUBLE) / 60.0)
            ELSE CAST(p.total_salary_per_month AS DOUBLE) END AS cost_per_hour
FROM hours h JOIN pay p ON h.branch_id = p.branch_id AND h.year = p.year AND h.month = p.month
)
SELECT branch_id, year, month, cost_per_hour,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY cost_per_hour DESC) AS INTEGER) AS cost_rank,
       COUNT(*) OVER (PARTITION BY year, month) AS branches
FROM m
