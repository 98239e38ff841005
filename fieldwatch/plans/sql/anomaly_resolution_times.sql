WITH seen AS (
  SELECT resolution_id, min(form_id) AS form_id,
    min(CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(created_date AS DATE) END) AS seen
  FROM anomaly_detections WHERE resolution_id IS NOT NULL GROUP BY resolution_id),
done AS (
  SELECT resolution_id,
    min(CASE WHEN regexp_matches(resolved_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(resolved_date AS DATE) END) AS done
  FROM anomaly_resolutions WHERE resolution_id IS NOT NULL GROUP BY resolution_id)
SELECT form_id, CAST(count(*) AS BIGINT) AS resolved, avg(date_diff('day', seen, done)) AS avg_days,
  CAST(max(date_diff('day', seen, done)) AS BIGINT) AS max_days
FROM seen JOIN done ON seen.resolution_id = done.resolution_id
WHERE seen IS NOT NULL AND done IS NOT NULL
GROUP BY form_id
