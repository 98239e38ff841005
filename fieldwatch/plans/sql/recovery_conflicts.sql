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
    FROM restored_rows) WHERE rn = 1),
d AS (
  SELECT o.key, list_value(
      CASE WHEN o.path IS DISTINCT FROM n.path THEN 'path' END,
      CASE WHEN o.todays_date IS DISTINCT FROM n.todays_date THEN 'todays_date' END,
      CASE WHEN o.submission_date IS DISTINCT FROM n.submission_date THEN 'submission_date' END,
      CASE WHEN o.wid IS DISTINCT FROM n.wid THEN 'wid' END,
      CASE WHEN o.hhid IS DISTINCT FROM n.hhid THEN 'hhid' END,
      CASE WHEN o.fields_json IS DISTINCT FROM n.fields_json THEN 'fields_json' END) AS all_changes
  FROM o JOIN n ON o.key = n.key)
SELECT key, list_filter(all_changes, lambda x: x IS NOT NULL) AS changed FROM d
WHERE len(list_filter(all_changes, lambda x: x IS NOT NULL)) > 0
