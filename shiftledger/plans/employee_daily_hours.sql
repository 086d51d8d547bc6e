-- Timesheets and worked minutes per employee and day, every row counted.
SELECT employee_id, date, COUNT(*) AS timesheets, CAST(SUM(CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 ELSE checkout // 60 - checkin // 60 END) AS BIGINT) AS worked_minutes
FROM timesheet_current GROUP BY ALL
