-- Valid work of employees whose salary is NULL, per branch and month.
SELECT e.branch_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       COUNT(DISTINCT e.employee_id) AS employees, COUNT(DISTINCT (e.employee_id, t.date)) AS work_days,
       CAST(SUM(CASE WHEN t.checkin IS NULL OR t.checkout IS NULL THEN 480
                     WHEN t.checkin // 60 >= t.checkout // 60 THEN 0
                     ELSE t.checkout // 60 - t.checkin // 60 END) AS BIGINT) AS worked_minutes
FROM employee_current e JOIN timesheet_current t
  ON e.employee_id = t.employee_id AND t.date >= e.join_date AND (e.resign_date IS NULL OR t.date < e.resign_date)
WHERE e.salary IS NULL
GROUP BY ALL
