WITH ev AS (
  SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS ts, e.state_entered AS state_entered,
    e.state_exited AS state_exited, e.task_failed AS task_failed
  FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories)),
cur AS (
  SELECT execution_arn, id, type, ts,
    coalesce(last_value(CASE WHEN state_entered IS NOT NULL THEN coalesce(state_entered.name, '') END IGNORE NULLS)
      OVER (PARTITION BY execution_arn ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS current_state
  FROM ev),
outcomes AS (
  SELECT execution_arn, string_split(execution_arn, ':')[-2] AS pipeline, id, current_state AS step,
    CASE type WHEN 'TaskSucceeded' THEN 'Succeeded' ELSE 'Failed' END AS status
  FROM cur WHERE type IN ('TaskSucceeded', 'TaskFailed')),
per_run AS (
  SELECT pipeline, step, execution_arn, count(*) AS n, count(*) FILTER (WHERE status = 'Failed') AS nf
  FROM outcomes GROUP BY pipeline, step, execution_arn)
SELECT pipeline, step, CAST(sum(n) AS BIGINT) AS attempts, CAST(sum(nf) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE nf > 0) AS BIGINT) AS runs_failed,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS runs_retried
FROM per_run GROUP BY pipeline, step
