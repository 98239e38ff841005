WITH d AS (
  SELECT form_id, count(DISTINCT resolution_id) AS n FROM anomaly_detections
  WHERE form_id IS NOT NULL AND form_id NOT IN ('v0demography', 'v0demography-repeat_individual')
  GROUP BY form_id),
r AS (
  SELECT form_id, count(DISTINCT resolution_id) AS n FROM anomaly_resolutions
  WHERE form_id IS NOT NULL AND form_id NOT IN ('v0demography', 'v0demography-repeat_individual')
  GROUP BY form_id),
t AS (SELECT (SELECT coalesce(sum(n), 0) FROM d) AS a, (SELECT coalesce(sum(n), 0) FROM r) AS r)
SELECT CAST(a AS BIGINT) AS anomalies, CAST(r AS BIGINT) AS resolved,
  printf('%.1f', CAST(100 * r AS DOUBLE) / nullif(CAST(a + r AS DOUBLE), 0)) || '%' AS burn_rate
FROM t
