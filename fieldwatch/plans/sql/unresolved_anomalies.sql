SELECT resolution_id,
  coalesce(list_sort(list_distinct(list(form_id) FILTER (WHERE form_id IS NOT NULL))), CAST([] AS VARCHAR[])) AS forms,
  min(created_date) AS first_created, CAST(count(*) AS BIGINT) AS rows
FROM anomaly_detections
WHERE resolution_id IS NOT NULL
  AND resolution_id NOT IN (SELECT resolution_id FROM anomaly_resolutions WHERE resolution_id IS NOT NULL)
GROUP BY resolution_id
