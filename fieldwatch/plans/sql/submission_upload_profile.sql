WITH sel AS (
  SELECT path FROM form_files
  WHERE starts_with(path, 'clean-form/') AND contains(path, '.csv') AND NOT contains(path, '-repeat')),
r AS (
  SELECT path, CAST(floor((((epoch_us(submission_date) % 86400000000) + 86400000000) % 86400000000) / 3600000000) AS INTEGER) AS hour_of_day,
    (epoch_us(submission_date) - epoch_us(CAST(CASE WHEN regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END AS TIMESTAMP))) / 3600000000.0 AS delay
  FROM form_rows WHERE path IN (SELECT path FROM sel))
SELECT path, hour_of_day, CAST(count(*) AS BIGINT) AS receipts, CAST(count(delay) AS BIGINT) AS dated,
  avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM r GROUP BY path, hour_of_day
