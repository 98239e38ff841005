WITH ev AS (
  SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS ts, e.state_entered AS state_entered,
    e.state_exited AS state_exited, e.task_failed AS task_failed
  FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories)),
cur AS (
  SELECT execution_arn, id, type, ts,
    coalesce(last_value(CASE WHEN state_entered IS NOT NULL THEN coalesce(state_entered.name, '') END IGNORE NULLS)
      OVER (PARTITION BY execution_arn ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS current_state
  FROM ev)
SELECT execution_arn, id, type, current_state FROM cur
