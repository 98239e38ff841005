WITH s AS (SELECT wid, count(*) AS submissions FROM form_rows WHERE wid IS NOT NULL GROUP BY wid),
a AS (SELECT anomalies_reports_to_wid AS wid, count(DISTINCT resolution_id) AS anomalies FROM anomaly_detections
      WHERE anomalies_reports_to_wid IS NOT NULL GROUP BY anomalies_reports_to_wid)
SELECT coalesce(s.wid, a.wid) AS wid, CAST(coalesce(s.submissions, 0) AS BIGINT) AS submissions,
  CAST(coalesce(a.anomalies, 0) AS BIGINT) AS anomalies,
  CASE WHEN coalesce(s.submissions, 0) > 0
       THEN CAST(100.0 AS DOUBLE) * coalesce(a.anomalies, 0) / s.submissions END AS per_100
FROM s FULL OUTER JOIN a ON s.wid = a.wid
