-- Days and minutes beyond 480 a day per employee and month.
WITH d AS (SELECT employee_id, date, SUM(CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 ELSE checkout // 60 - checkin // 60 END) AS wm FROM timesheet_current GROUP BY ALL)
SELECT employee_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       COUNT(*) AS overtime_days, CAST(SUM(wm - 480) AS BIGINT) AS overtime_minutes
FROM d WHERE wm > 480 GROUP BY ALL
