-- First days of the first and last months of all stored timesheets.
SELECT CAST(date_trunc('month', min(date)) AS DATE) AS start_date,
       CAST(date_trunc('month', max(date)) AS DATE) AS end_date
FROM timesheet_current
