-- Valid lines of the landed employee files, typed by the schema and bound by header names.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM landed_lines WHERE starts_with(file_name, 'hr/employees/')),
hd AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[\s\x{00A0}"]+|[\s\x{00A0}"]+$', '', 'g')) AS h FROM l WHERE line_no = 1),
body AS (
  SELECT l.file_name, l.line_no, l.load_date, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[\s\x{00A0}"]+|[\s\x{00A0}"]+$', '', 'g')) AS f, hd.h
  FROM l JOIN hd USING (file_name) WHERE l.line_no > 1),
raw AS (
  SELECT file_name, line_no, load_date, len(f) = 5 AND len(h) = 5 AS width_ok,
    CASE WHEN len(f) = 5 AND len(h) = 5 AND list_position(h, 'employee_id') > 0 THEN NULLIF(NULLIF(f[list_position(h, 'employee_id')], ''), 'NA') END AS employee_id,
    CASE WHEN len(f) = 5 AND len(h) = 5 AND list_position(h, 'branch_id') > 0 THEN NULLIF(NULLIF(f[list_position(h, 'branch_id')], ''), 'NA') END AS branch_id,
    CASE WHEN len(f) = 5 AND len(h) = 5 AND list_position(h, 'salary') > 0 THEN NULLIF(NULLIF(f[list_position(h, 'salary')], ''), 'NA') END AS salary,
    CASE WHEN len(f) = 5 AND len(h) = 5 AND list_position(h, 'join_date') > 0 THEN NULLIF(NULLIF(f[list_position(h, 'join_date')], ''), 'NA') END AS join_date,
    CASE WHEN len(f) = 5 AND len(h) = 5 AND list_position(h, 'resign_date') > 0 THEN NULLIF(NULLIF(f[list_position(h, 'resign_date')], ''), 'NA') END AS resign_date
  FROM body)
SELECT file_name, line_no, load_date,
       CAST(employee_id AS BIGINT) AS employee_id, CAST(branch_id AS BIGINT) AS branch_id,
       CAST(CAST(salary AS DECIMAL(38, 18)) AS BIGINT) AS salary,
       CAST(join_date AS DATE) AS join_date, CAST(resign_date AS DATE) AS resign_date
FROM raw
WHERE width_ok
  AND employee_id IS NOT NULL AND regexp_full_match(employee_id, '[+-]?[0-9]+')
  AND (branch_id IS NULL OR regexp_full_match(branch_id, '[+-]?[0-9]+'))
  AND (salary IS NULL OR regexp_full_match(salary, '[+-]?[0-9]+(\.0+)?'))
  AND (join_date IS NULL OR (regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(join_date AS DATE) IS NOT NULL))
  AND (resign_date IS NULL OR (regexp_full_match(resign_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(resign_date AS DATE) IS NOT NULL))
