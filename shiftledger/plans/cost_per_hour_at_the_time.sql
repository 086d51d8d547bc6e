-- The mart with each month's own salaries: the last row loaded by the month's end, or the first row of all.
WITH people AS (
  SELECT employee_id, arg_max(struct_pack(j := join_date, r := resign_date), (load_date, file_name, line_no)) AS p
  FROM employee_staging WHERE employee_id IS NOT NULL GROUP BY employee_id),
sheets AS (
  SELECT unnest(arg_max(struct_pack(employee_id, date, checkin, checkout), (load_date, file_name, line_no)))
  FROM timesheet_staging GROUP BY timesheet_id),
bounds AS (SELECT CAST(date_trunc('month', min(date)) AS DATE) AS s, CAST(date_trunc('month', max(date)) AS DATE) AS e FROM sheets),
months AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds),
paid AS (
  SELECT employee_id, m FROM people, months, bounds
  WHERE date_trunc('month', p.j) <= m AND m <= coalesce(date_trunc('month', p.r), e)),
of_the_time AS (
  SELECT employee_id, m,
         coalesce(arg_max(struct_pack(b := branch_id, s := salary), (load_date, file_name, line_no)) FILTER (load_date <= last_day(m)),
                  arg_min(struct_pack(b := branch_id, s := salary), (load_date, file_name, line_no))) AS v
  FROM paid JOIN employee_staging USING (employee_id) GROUP BY employee_id, m),
hours AS (
  SELECT employee_id, CAST(date_trunc('month', date) AS DATE) AS m,
         sum(CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 ELSE greatest(checkout // 60 - checkin // 60, 0) END) AS mins
  FROM sheets JOIN people USING (employee_id)
  WHERE date >= p.j AND (p.r IS NULL OR date < p.r)
  GROUP BY ALL),
totals AS (
  SELECT v.b AS branch_id, m, CAST(coalesce(sum(v.s), 0) AS BIGINT) AS pay, CAST(sum(mins) AS DOUBLE) / 60 AS hours
  FROM of_the_time LEFT JOIN hours USING (employee_id, m)
  WHERE v.b IS NOT NULL GROUP BY ALL HAVING count(mins) > 0)
SELECT branch_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, pay AS total_salary_per_month,
       hours AS total_hours_per_branch, CASE WHEN hours > 0 THEN pay / hours ELSE CAST(pay AS DOUBLE) END AS cost_per_hour
FROM totals
