WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY submission_date DESC NULLS LAST,
      todays_date DESC NULLS LAST, fields_json DESC NULLS LAST, path DESC NULLS LAST, wid DESC NULLS LAST,
      hhid DESC NULLS LAST) AS rn
    FROM form_rows) WHERE rn = 1),
n AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY submission_date DESC NULLS LAST,
      todays_date DESC NULLS LAST, fields_json DESC NULLS LAST, path DESC NULLS LAST, wid DESC NULLS LAST,
      hhid DESC NULLS LAST, review_state DESC NULLS LAST) AS rn
    FROM restored_rows) WHERE rn = 1)
SELECT coalesce(n.key, o.key) AS key,
  CASE WHEN n.key IS NOT NULL THEN n.path ELSE o.path END AS path,
  CASE WHEN n.key IS NOT NULL THEN n.todays_date ELSE o.todays_date END AS todays_date,
  CASE WHEN n.key IS NOT NULL THEN n.submission_date ELSE o.submission_date END AS submission_date,
  CASE WHEN n.key IS NOT NULL THEN n.wid ELSE o.wid END AS wid,
  CASE WHEN n.key IS NOT NULL THEN n.hhid ELSE o.hhid END AS hhid,
  CASE WHEN n.key IS NOT NULL THEN n.fields_json ELSE o.fields_json END AS fields_json,
  n.review_state,
  CASE WHEN o.key IS NOT NULL AND n.key IS NOT NULL THEN 'both' WHEN n.key IS NOT NULL THEN 'new' ELSE 'old' END AS origin
FROM o FULL OUTER JOIN n ON o.key = n.key
