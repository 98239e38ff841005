SELECT CAST(rank AS INTEGER) AS rank, anomalies_reports_to_wid, anomalies FROM (
  SELECT anomalies_reports_to_wid, CAST(count(DISTINCT resolution_id) AS BIGINT) AS anomalies,
    row_number() OVER (ORDER BY count(DISTINCT resolution_id) DESC, anomalies_reports_to_wid ASC) AS rank
  FROM anomaly_detections WHERE anomalies_reports_to_wid IS NOT NULL GROUP BY anomalies_reports_to_wid)
WHERE rank <= 10
