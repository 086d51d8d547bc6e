-- Payroll of every paid branch-month beside pay by worked hour, at 173 hours to a salary.
WITH bounds AS (
  SELECT CAST(date_trunc('month', min(date)) AS DATE) AS s, CAST(date_trunc('month', max(date)) AS DATE) AS e FROM timesheet_current),
months AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds),
payroll AS (
  SELECT branch_id, m, CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary_per_month
  FROM months, bounds, employee_current
  WHERE branch_id IS NOT NULL AND date_trunc('month', join_date) <= m AND m <= coalesce(date_trunc('month', resign_date), e)
  GROUP BY ALL),
pay AS (
  SELECT branch_id, CAST(date_trunc('month', date) AS DATE) AS m,
         sum(salary * CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 ELSE greatest(checkout // 60 - checkin // 60, 0) END) / 60.0 / 173 AS hourly_pay
  FROM employee_current JOIN timesheet_current USING (employee_id)
  WHERE date >= join_date AND (resign_date IS NULL OR date < resign_date)
  GROUP BY ALL)
SELECT branch_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, total_salary_per_month,
       CAST(coalesce(hourly_pay, 0) AS DOUBLE) AS hourly_pay,
       CAST(coalesce(hourly_pay, 0) / nullif(total_salary_per_month, 0) AS DOUBLE) AS pay_ratio
FROM payroll LEFT JOIN pay USING (branch_id, m)
