WITH r AS (SELECT path, key, CASE WHEN regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END AS visit_date, submission_date FROM form_rows),
l AS (SELECT *, epoch_us(submission_date) - epoch_us(CAST(visit_date AS TIMESTAMP)) AS lag_us
      FROM r WHERE visit_date IS NOT NULL)
SELECT DISTINCT path, key, visit_date, submission_date, CAST(lag_us // 86400000000 AS BIGINT) AS days_late
FROM l WHERE lag_us > 2 * 86400000000
