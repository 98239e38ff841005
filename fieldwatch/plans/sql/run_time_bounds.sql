WITH ev AS (
  SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS ts, e.state_entered AS state_entered,
    e.state_exited AS state_exited, e.task_failed AS task_failed
  FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories)),
b AS (
  SELECT execution_arn,
    arg_max(ts, id) FILTER (WHERE type = 'ExecutionStarted') AS start_ts,
    arg_max(ts, id) FILTER (WHERE type IN ('ExecutionSucceeded', 'ExecutionFailed')) AS end_ts
  FROM ev GROUP BY execution_arn)
SELECT h.execution_arn, b.start_ts, b.end_ts FROM run_histories h LEFT JOIN b ON h.execution_arn = b.execution_arn
