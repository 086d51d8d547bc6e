-- The books of every month of loads (the mart with the salaries of the time, over what was loaded by then), less those before.
WITH posted AS (
  SELECT DISTINCT last_day(load_date) AS p FROM (SELECT load_date FROM employee_staging UNION ALL SELECT load_date FROM timesheet_staging)),
people AS (
  SELECT p, employee_id, arg_max(struct_pack(j := join_date, r := resign_date), (load_date, file_name, line_no)) AS v
  FROM employee_staging JOIN posted ON load_date <= p WHERE employee_id IS NOT NULL GROUP BY ALL),
sheets AS (
  SELECT p, timesheet_id, arg_max(struct_pack(e := employee_id, d := date, i := checkin, o := checkout), (load_date, file_name, line_no)) AS t
  FROM timesheet_staging JOIN posted ON load_date <= p GROUP BY ALL),
hours AS (
  SELECT p, employee_id, date_trunc('month', t.d) AS m,
         sum(CASE WHEN t.i IS NULL OR t.o IS NULL THEN 480 ELSE greatest(t.o // 60 - t.i // 60, 0) END) AS mins
  FROM sheets JOIN people USING (p) WHERE t.e = employee_id AND t.d >= v.j AND (v.r IS NULL OR t.d < v.r) GROUP BY ALL),
paid AS (
  SELECT p, employee_id, m FROM people JOIN (SELECT DISTINCT p, m FROM hours) USING (p)
  WHERE date_trunc('month', v.j) <= m AND (v.r IS NULL OR m <= v.r)),
terms AS (
  SELECT p, employee_id, m,
         coalesce(arg_max(struct_pack(b := branch_id, s := salary), (load_date, file_name, line_no)) FILTER (load_date <= last_day(m)),
                  arg_min(struct_pack(b := branch_id, s := salary), (load_date, file_name, line_no))) AS v
  FROM paid JOIN employee_staging USING (employee_id) WHERE load_date <= p GROUP BY ALL),
books AS (
  SELECT p, v.b AS b, m, coalesce(sum(v.s), 0) AS pay, sum(mins) AS mins
  FROM terms LEFT JOIN hours USING (p, employee_id, m) WHERE v.b IS NOT NULL GROUP BY ALL HAVING count(mins) > 0),
filled AS (
  SELECT p, b, m, coalesce(pay, 0) AS pay, coalesce(mins, 0) AS mins
  FROM posted CROSS JOIN (SELECT DISTINCT b, m FROM books) LEFT JOIN books USING (p, b, m)),
moves AS (
  SELECT p, b, m, pay - coalesce(lag(pay) OVER w, 0) AS pay, mins - coalesce(lag(mins) OVER w, 0) AS mins
  FROM filled WINDOW w AS (PARTITION BY b, m ORDER BY p))
SELECT CAST(year(p) AS INTEGER) AS posted_year, CAST(month(p) AS INTEGER) AS posted_month, b AS branch_id,
       CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(pay AS BIGINT) AS salary_posted, CAST(mins AS DOUBLE) / 60 AS hours_posted
FROM moves WHERE pay <> 0 OR mins <> 0
