WITH r AS (SELECT wid, CASE WHEN regexp_matches(todays_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_cast(substr(todays_date, 1, 10) AS DATE) END AS vd FROM form_rows),
c AS (SELECT wid, count(*) AS submissions FROM r
      WHERE wid IS NOT NULL AND CAST(vd AS TIMESTAMP) >= TIMESTAMP '2024-01-18 21:00:00' GROUP BY wid)
SELECT CAST(rank AS INTEGER) AS rank, wid, CAST(submissions AS BIGINT) AS submissions FROM (
  SELECT wid, submissions, row_number() OVER (ORDER BY submissions DESC, wid ASC) AS rank FROM c)
WHERE rank <= 10
