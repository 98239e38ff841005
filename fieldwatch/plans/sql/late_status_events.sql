WITH first AS (
  SELECT id, arg_min(struct_pack(received_at := received_at, time := time, sm := detail.stateMachineArn),
                     struct_pack(received_at := received_at, time := time, sm := detail.stateMachineArn)) AS f
  FROM status_changes WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change' GROUP BY id),
lags AS (SELECT regexp_extract(f.sm, '[^:]*$') AS pipeline, epoch_us(f.received_at) - epoch_us(f.time) AS lag_us FROM first)
SELECT pipeline, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS late,
  max(lag_us) / 1000000.0 AS max_lag_seconds
FROM lags GROUP BY pipeline
