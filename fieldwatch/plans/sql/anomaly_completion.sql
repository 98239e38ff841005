WITH d AS (
  SELECT form_id, count(DISTINCT resolution_id) AS anomalies FROM anomaly_detections
  WHERE form_id IS NOT NULL AND form_id NOT IN ('v0demography', 'v0demography-repeat_individual')
  GROUP BY form_id),
r AS (
  SELECT form_id, count(DISTINCT resolution_id) AS resolved FROM anomaly_resolutions
  WHERE form_id IS NOT NULL AND form_id NOT IN ('v0demography', 'v0demography-repeat_individual')
  GROUP BY form_id)
SELECT d.form_id, CAST(d.anomalies AS BIGINT) AS anomalies, CAST(r.resolved AS BIGINT) AS resolved,
  coalesce(printf('%.1f', 100 * (CAST(r.resolved AS DOUBLE) / nullif(CAST(d.anomalies + r.resolved AS DOUBLE), 0))) || '%',
           '0.0%') AS completion
FROM d LEFT JOIN r ON d.form_id = r.form_id
