WITH d AS (SELECT resolution_id, min(created_date) AS day FROM anomaly_detections
           WHERE resolution_id IS NOT NULL GROUP BY resolution_id),
r AS (SELECT resolution_id, min(resolved_date) AS day FROM anomaly_resolutions
      WHERE resolution_id IS NOT NULL GROUP BY resolution_id),
u AS (SELECT day, 1 AS d, 0 AS r FROM d WHERE day IS NOT NULL
      UNION ALL SELECT day, 0 AS d, 1 AS r FROM r WHERE day IS NOT NULL)
SELECT day, CAST(sum(d) AS BIGINT) AS detected, CAST(sum(r) AS BIGINT) AS resolved FROM u GROUP BY day
