-- Weekend share of valid timesheets and worked minutes per branch and month.
SELECT e.branch_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       COUNT(*) AS timesheets,
       COUNT(*) FILTER (WHERE dayofweek(t.date) IN (0, 6)) AS weekend_timesheets,
       CAST(COALESCE(SUM(CASE WHEN dayofweek(t.date) IN (0, 6) THEN CASE WHEN t.checkin IS NULL OR t.checkout IS NULL THEN 480 WHEN t.checkin // 60 >= t.checkout // 60 THEN 0 ELSE t.checkout // 60 - t.checkin // 60 END END), 0) AS BIGINT) AS weekend_minutes,
       CAST(COUNT(*) FILTER (WHERE dayofweek(t.date) IN (0, 6)) AS DOUBLE) / COUNT(*) AS weekend_share
FROM employee_current e JOIN timesheet_current t
  ON e.employee_id = t.employee_id AND t.date >= e.join_date AND (e.resign_date IS NULL OR t.date < e.resign_date)
WHERE e.branch_id IS NOT NULL
GROUP BY ALL
