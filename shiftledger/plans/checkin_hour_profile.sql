-- Timesheets and distinct employees by ISO weekday and check-in hour.
SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(checkin // 3600 AS INTEGER) AS hour,
       COUNT(*) AS timesheets, COUNT(DISTINCT employee_id) AS employees
FROM timesheet_current WHERE checkin IS NOT NULL GROUP BY ALL
