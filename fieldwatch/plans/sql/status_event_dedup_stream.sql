SELECT id, source, detail_type, time, execution_arn, status, received_at FROM (
  SELECT id, source, detail_type, time, detail.executionArn AS execution_arn, detail.status AS status, received_at,
    row_number() OVER (PARTITION BY id ORDER BY received_at ASC NULLS FIRST, time ASC NULLS FIRST,
      detail.status ASC NULLS FIRST, detail.executionArn ASC NULLS FIRST, source ASC NULLS FIRST,
      detail_type ASC NULLS FIRST) AS rn
  FROM status_changes)
WHERE rn = 1
