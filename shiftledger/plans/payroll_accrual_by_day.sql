-- Payroll accrued day by day: every paid month is expanded into its days.
WITH bounds AS (
  SELECT CAST(date_trunc('month', min(date)) AS DATE) AS s, CAST(date_trunc('month', max(date)) AS DATE) AS e FROM timesheet_current),
months AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds),
paid AS (
  SELECT m, branch_id, salary, join_date, resign_date
  FROM months, bounds, employee_current
  WHERE date_trunc('month', join_date) <= m AND m <= coalesce(date_trunc('month', resign_date), e)),
by_employee AS (
  SELECT m, branch_id, salary,
         len([d FOR d IN generate_series(CAST(m AS TIMESTAMP), CAST(last_day(m) AS TIMESTAMP), INTERVAL 1 DAY)
              IF d >= join_date AND (resign_date IS NULL OR d < resign_date)]) AS employed
  FROM paid)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, branch_id,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary_per_month,
       coalesce(CAST(sum(salary * employed) AS DOUBLE) / extract(day FROM last_day(m)), 0.0) AS accrued_salary
FROM months LEFT JOIN by_employee USING (m)
GROUP BY m, branch_id
