SELECT extid, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT starting_safety_status) + max(CASE WHEN starting_safety_status IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS statuses
FROM participants GROUP BY extid HAVING count(*) > 1
