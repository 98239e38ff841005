WITH failures AS (
    SELECT detail.stateMachineArn AS state_machine_arn, detail.executionArn AS execution_arn, time
    FROM status_changes
    WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change'
      AND detail.status = 'FAILED'
      AND regexp_matches(detail.stateMachineArn,
                         ':(form-batch|report-render|server-backup|anomaly-sheets-sync|metadata-update)$')
      AND received_at - time <= INTERVAL 3 DAY
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 24 HOUR, true) AS opens
    FROM failures WINDOW w AS (PARTITION BY state_machine_arn ORDER BY time)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY state_machine_arn ORDER BY time) AS burst
    FROM marked
)
SELECT state_machine_arn, min(time) AS first_failure, max(time) AS last_failure,
       count(DISTINCT execution_arn) AS failures
FROM numbered GROUP BY state_machine_arn, burst
