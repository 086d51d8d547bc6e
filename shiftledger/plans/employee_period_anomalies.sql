-- Employees whose period cannot be paid normally, first anomaly that applies.
WITH b AS (SELECT CAST(date_trunc('month', max(date)) AS DATE) AS e FROM timesheet_current)
SELECT employee_id, anomaly FROM (
  SELECT employee_id,
         CASE WHEN join_date IS NULL THEN 'no_join_date'
              WHEN resign_date < join_date THEN 'resign_before_join'
              WHEN resign_date = join_date THEN 'resign_on_join'
              WHEN CAST(date_trunc('month', join_date) AS DATE) > b.e THEN 'joins_after_calendar' END AS anomaly
  FROM employee_current, b)
WHERE anomaly IS NOT NULL
