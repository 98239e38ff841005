SELECT regexp_extract(detail.stateMachineArn, '[^:]*$') AS pipeline,
  timezone('UTC', date_trunc('hour', time AT TIME ZONE 'UTC')) AS hour, detail.status AS status,
  CAST(count(DISTINCT id) AS BIGINT) AS events
FROM status_changes WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change'
GROUP BY ALL
