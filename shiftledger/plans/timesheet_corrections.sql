-- Timesheets reloaded with different values, with the minutes of the first and last version.
WITH s AS (SELECT DISTINCT ON (file_name, line_no) * FROM timesheet_staging WHERE timesheet_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date, file_name, line_no) AS first_rn,
         row_number() OVER (PARTITION BY timesheet_id ORDER BY load_date DESC, file_name DESC, line_no DESC) AS last_rn,
         CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0
              ELSE checkout // 60 - checkin // 60 END AS wm
  FROM s),
v AS (SELECT timesheet_id, COUNT(DISTINCT (employee_id, date, checkin, checkout)) AS versions FROM s GROUP BY ALL)
SELECT v.timesheet_id, v.versions,
       CAST(max(o.wm) FILTER (WHERE o.first_rn = 1) AS INTEGER) AS first_minutes,
       CAST(max(o.wm) FILTER (WHERE o.last_rn = 1) AS INTEGER) AS last_minutes
FROM v JOIN o USING (timesheet_id) WHERE v.versions > 1 GROUP BY v.timesheet_id, v.versions
