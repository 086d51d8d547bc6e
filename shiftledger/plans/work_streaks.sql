-- Distinct work days and the longest run of consecutive days per employee.
WITH d AS (SELECT DISTINCT employee_id, date FROM timesheet_current WHERE employee_id IS NOT NULL AND date IS NOT NULL),
i AS (SELECT employee_id, date, date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT employee_id, island, COUNT(*) AS len, min(date) AS start FROM i GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY len DESC, start ASC) AS rn,
                  SUM(len) OVER (PARTITION BY employee_id) AS days FROM r)
SELECT employee_id, CAST(days AS BIGINT) AS work_days, CAST(len AS INTEGER) AS longest_streak, start AS streak_start
FROM ranked WHERE rn = 1
