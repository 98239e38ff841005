WITH durations AS (
  SELECT execution_arn, regexp_extract(sm, '[^:]*$') AS pipeline, status,
    make_timestamp(start_ms * 1000) AS start_time, make_timestamp(stop_ms * 1000) AS stop_time,
    (stop_ms - start_ms) / 1000.0 AS duration_seconds
  FROM (
    SELECT detail.executionArn AS execution_arn, detail.stateMachineArn AS sm, detail.status AS status,
      detail.startDate AS start_ms, detail.stopDate AS stop_ms,
      row_number() OVER (PARTITION BY detail.executionArn ORDER BY time DESC NULLS LAST, detail.status DESC NULLS LAST,
        detail.stateMachineArn DESC NULLS LAST, detail.startDate DESC NULLS LAST, detail.stopDate DESC NULLS LAST) AS rn
    FROM status_changes
    WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change' AND detail.status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT', 'ABORTED'))
  WHERE rn = 1)
SELECT pipeline, CAST(stop_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate
FROM durations WHERE stop_time IS NOT NULL GROUP BY pipeline, day
