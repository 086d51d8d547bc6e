-- One row per month between the timesheet bounds.
WITH b AS (
  SELECT CAST(date_trunc('month', min(date)) AS DATE) AS s, CAST(date_trunc('month', max(date)) AS DATE) AS e
  FROM timesheet_current)
SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b
