SELECT execution_arn, state_machine_arn, fetched_at, CAST(len(events) AS BIGINT) AS n_events
FROM run_histories
WHERE execution_arn IN (SELECT detail.executionArn FROM status_changes WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change' AND detail.status = 'FAILED'
  AND (ends_with(detail.stateMachineArn, ':form-batch') OR ends_with(detail.stateMachineArn, ':report-render')
    OR ends_with(detail.stateMachineArn, ':server-backup') OR ends_with(detail.stateMachineArn, ':anomaly-sheets-sync')
    OR ends_with(detail.stateMachineArn, ':metadata-update')))
