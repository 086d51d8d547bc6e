-- Minutes and hours worked per stored timesheet.
SELECT timesheet_id, employee_id, date,
       CAST(CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 ELSE checkout // 60 - checkin // 60 END AS INTEGER) AS worked_minutes,
       CAST(CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 ELSE checkout // 60 - checkin // 60 END AS DOUBLE) / 60.0 AS worked_hours
FROM timesheet_current
