-- Cost per worked hour of each employee in each paid month inside the calendar.
WITH b AS (
  SELECT CAST(date_trunc('month', min(date)) AS DATE) AS s, CAST(date_trunc('month', max(date)) AS DATE) AS e
  FROM timesheet_current),
act AS (
  SELECT employee_id, branch_id, salary, CAST(m AS DATE) AS month_start FROM (
    SELECT employee_id, branch_id, salary,
           unnest(generate_series(CAST(date_trunc('month', join_date) AS DATE),
                                  COALESCE(CAST(date_trunc('month', resign_date) AS DATE), b.e),
                                  INTERVAL 1 MONTH)) AS m
    FROM employee_current, b WHERE join_date IS NOT NULL)),
hrs AS (
  SELECT e.employee_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
         CAST(SUM(CASE WHEN t.checkin IS NULL OR t.checkout IS NULL THEN 480
                       WHEN t.checkin // 60 >= t.checkout // 60 THEN 0
                       ELSE t.checkout // 60 - t.checkin // 60 END) AS DOUBLE) / 60.0 AS hours
  FROM employee_current e JOIN timesheet_current t
    ON e.employee_id = t.employee_id AND t.date >= e.join_date AND (e.resign_date IS NULL OR t.date < e.resign_date)
  GROUP BY ALL)
SELECT a.employee_id, a.branch_id, CAST(year(a.month_start) AS INTEGER) AS year, CAST(month(a.month_start) AS INTEGER) AS month,
       a.salary, COALESCE(h.hours, 0.0) AS hours,
       CASE WHEN COALESCE(h.hours, 0.0) > 0 THEN a.salary / h.hours ELSE CAST(a.salary AS DOUBLE) END AS cost_per_hour
FROM act a, b
LEFT JOIN hrs h ON h.employee_id = a.employee_id AND h.year = year(a.month_start) AND h.month = month(a.month_start)
WHERE a.month_start BETWEEN b.s AND b.e
