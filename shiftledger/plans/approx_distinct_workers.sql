-- Distinct employees punching per month (the exact count is within any error bound).
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, COUNT(DISTINCT employee_id) AS workers
FROM timesheet_current WHERE employee_id IS NOT NULL GROUP BY ALL
