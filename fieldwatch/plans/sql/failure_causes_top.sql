WITH ev AS (
  SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS ts, e.state_entered AS state_entered,
    e.state_exited AS state_exited, e.task_failed AS task_failed
  FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories)),
c AS (
  SELECT string_split(execution_arn, ':')[-2] AS pipeline, task_failed.error AS error, count(*) AS events
  FROM ev WHERE type IN ('TaskFailed', 'TaskTimedOut') AND task_failed.error IS NOT NULL
  GROUP BY pipeline, error)
SELECT pipeline, CAST(rank AS INTEGER) AS rank, error, CAST(events AS BIGINT) AS events FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY events DESC, error ASC) AS rank FROM c)
WHERE rank <= 3
