SELECT CAST(rank AS INTEGER) AS rank, anomalies_id, anomalies FROM (
  SELECT anomalies_id, CAST(count(DISTINCT resolution_id) AS BIGINT) AS anomalies,
    row_number() OVER (ORDER BY count(DISTINCT resolution_id) DESC, anomalies_id ASC) AS rank
  FROM anomaly_detections WHERE anomalies_id IS NOT NULL GROUP BY anomalies_id)
WHERE rank <= 10
