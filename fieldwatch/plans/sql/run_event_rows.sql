SELECT execution_arn, e.id AS id, e.type AS type, e.timestamp AS event_ts, e.state_entered.name AS state_name
FROM (SELECT execution_arn, unnest(events) AS e FROM run_histories)
