-- Staged timesheet rows by load month and delay bucket, with the largest delay.
WITH d AS (
  SELECT load_date, load_date - date AS delay FROM timesheet_staging)
SELECT CAST(year(load_date) AS INTEGER) AS load_year, CAST(month(load_date) AS INTEGER) AS load_month,
       CASE WHEN delay < 0 THEN 'negative' WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7'
            WHEN delay <= 30 THEN '8-30' WHEN delay <= 365 THEN '31-365' WHEN delay > 365 THEN 'over_365' END AS bucket,
       COUNT(*) AS rows, CAST(max(delay) AS INTEGER) AS max_delay
FROM d GROUP BY ALL
