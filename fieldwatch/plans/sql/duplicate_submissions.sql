WITH v AS (
  SELECT path, key, todays_date, submission_date, wid, hhid, fields_json, count(*) AS n
  FROM form_rows GROUP BY ALL)
SELECT key, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY key HAVING sum(n) > 1
