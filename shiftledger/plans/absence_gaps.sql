-- Gaps of at least 30 days between consecutive valid work days of an employee.
WITH d AS (
  SELECT DISTINCT e.employee_id, t.date FROM employee_current e JOIN timesheet_current t
    ON e.employee_id = t.employee_id AND t.date >= e.join_date AND (e.resign_date IS NULL OR t.date < e.resign_date)),
p AS (SELECT employee_id, date, lag(date) OVER (PARTITION BY employee_id ORDER BY date) AS prev FROM d)
SELECT employee_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE prev IS NOT NULL AND date - prev - 1 >= 30
