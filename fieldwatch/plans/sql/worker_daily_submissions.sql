SELECT wid, visit_date, CAST(count(*) AS BIGINT) AS submissions FROM (
  SELECT CASE WHEN wid IN ('NA', '') THEN NULL ELSE wid END AS wid, CASE WHEN regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END AS visit_date FROM form_rows)
WHERE wid IS NOT NULL AND visit_date IS NOT NULL
GROUP BY wid, visit_date
