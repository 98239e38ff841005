WITH s AS (
  SELECT extid, CASE WHEN regexp_matches(run_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(run_date AS DATE) END AS rd,
    safety_icf_status, efficacy_icf_status
  FROM icf_snapshots),
days AS (SELECT DISTINCT extid, rd FROM s),
ordered AS (SELECT extid, rd, lag(rd) OVER (PARTITION BY extid ORDER BY rd) AS prev FROM days),
vals AS (
  SELECT DISTINCT extid, rd, 'safety' AS field, safety_icf_status AS st FROM s
  UNION ALL
  SELECT DISTINCT extid, rd, 'efficacy' AS field, efficacy_icf_status AS st FROM s)
SELECT o.extid, o.rd AS run_date, o.prev AS previous_run_date, c.field, p.st AS old_status, c.st AS new_status
FROM ordered o
JOIN vals c ON c.extid = o.extid AND c.rd = o.rd
JOIN vals p ON p.extid = o.extid AND p.rd = o.prev AND p.field = c.field
WHERE p.st IS DISTINCT FROM c.st
