WITH ev AS (
  SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS ts, e.state_entered AS state_entered,
    e.state_exited AS state_exited, e.task_failed AS task_failed
  FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories))
SELECT execution_arn, id, type, ts AS event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY execution_arn ORDER BY id) AS n FROM ev)
WHERE n <= 300
