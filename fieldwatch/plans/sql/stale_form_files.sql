WITH sel AS (
  SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1') AS fid FROM form_files
  WHERE starts_with(path, 'clean-form/') AND contains(path, '.csv') AND NOT contains(path, '-repeat')),
last AS (
  SELECT path, max(CASE WHEN regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END) AS last_visit_date, max(CASE WHEN substr(todays_date, 1, 10) <= '2024-01-25' AND regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END) AS last_past_visit, max(submission_date) AS last_submission FROM form_rows GROUP BY path)
SELECT sel.path, sel.fid, last.last_visit_date, last.last_submission,
  CAST(date_diff('day', last.last_visit_date, DATE '2024-01-25') AS BIGINT) AS days_since_visit,
  coalesce(date_diff('day', last.last_past_visit, DATE '2024-01-25') > 14, true) AS stale
FROM sel LEFT JOIN last ON sel.path = last.path
