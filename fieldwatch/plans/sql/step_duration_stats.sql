WITH ev AS (
  SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS ts, e.state_entered AS state_entered,
    e.state_exited AS state_exited, e.task_failed AS task_failed
  FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories)),
en AS (
  SELECT execution_arn, string_split(execution_arn, ':')[-2] AS pipeline, id, state_entered.name AS step, ts
  FROM ev WHERE type = 'TaskStateEntered'),
ex AS (SELECT execution_arn, id, state_exited.name AS step, ts FROM ev WHERE type = 'TaskStateExited'),
nx AS (
  SELECT en.*, (SELECT min(e2.id) FROM en e2 WHERE e2.execution_arn = en.execution_arn AND e2.step = en.step
                AND e2.id > en.id) AS next_entry
  FROM en),
pr AS (
  SELECT nx.*, (SELECT arg_min(ex.ts, ex.id) FROM ex WHERE ex.execution_arn = nx.execution_arn AND ex.step = nx.step
                AND ex.id > nx.id AND (nx.next_entry IS NULL OR ex.id < nx.next_entry)) AS exit_ts
  FROM nx)
SELECT pipeline, step, CAST(count(*) AS BIGINT) AS entries, CAST(count(exit_ts) AS BIGINT) AS completed,
  avg((epoch_us(exit_ts) - epoch_us(ts)) / 1000000.0) AS avg_seconds,
  max((epoch_us(exit_ts) - epoch_us(ts)) / 1000000.0) AS max_seconds
FROM pr GROUP BY pipeline, step
