-- Rows and share of timesheets with a missing punch, per year.
SELECT CAST(year(date) AS INTEGER) AS year, COUNT(*) AS timesheets,
       COUNT(*) FILTER (WHERE checkin IS NULL OR checkout IS NULL) AS missing,
       CAST(COUNT(*) FILTER (WHERE checkin IS NULL OR checkout IS NULL) AS DOUBLE) / COUNT(*) AS missing_share
FROM timesheet_current GROUP BY ALL
