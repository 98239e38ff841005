WITH listed AS (
  SELECT translate(trim(extid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS extid FROM member_rows
), roster AS (
  SELECT DISTINCT translate(trim(extid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS roster_extid
  FROM participants
), unknown AS (
  SELECT extid, CAST(count(*) AS BIGINT) AS listings FROM listed
  WHERE extid <> '' AND extid NOT IN (SELECT roster_extid FROM roster WHERE roster_extid IS NOT NULL) GROUP BY extid
)
SELECT extid, roster_extid, listings FROM unknown JOIN roster
ON roster_extid <> '' AND levenshtein(extid, roster_extid) = 1
