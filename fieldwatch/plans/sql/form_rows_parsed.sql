WITH sel AS (
  SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1') AS fid FROM form_files
  WHERE starts_with(path, 'clean-form/') AND contains(path, '.csv') AND NOT contains(path, '-repeat'))
SELECT r.path, sel.fid, r.key, CASE WHEN regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END AS visit_date, r.submission_date,
  CASE WHEN r.wid IN ('NA', '') THEN NULL ELSE r.wid END AS wid,
  CASE WHEN r.hhid IN ('NA', '') THEN NULL ELSE r.hhid END AS hhid
FROM form_rows r JOIN sel ON r.path = sel.path
