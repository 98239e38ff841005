SELECT execution_arn, state_machine_arn, status, start_time, stop_time, updated_at FROM (
  SELECT detail.executionArn AS execution_arn, detail.stateMachineArn AS state_machine_arn, detail.status AS status,
    timezone('UTC', make_timestamp(detail.startDate * 1000)) AS start_time,
    timezone('UTC', make_timestamp(detail.stopDate * 1000)) AS stop_time,
    time AS updated_at,
    row_number() OVER (PARTITION BY detail.executionArn ORDER BY time DESC NULLS LAST,
      (detail.status <> 'RUNNING') DESC NULLS LAST, detail.status DESC NULLS LAST,
      detail.stateMachineArn DESC NULLS LAST, detail.startDate DESC NULLS LAST, detail.stopDate DESC NULLS LAST) AS rn
  FROM status_changes WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change')
WHERE rn = 1
