WITH RECURSIVE links AS (
  SELECT DISTINCT f.hhid, m.extid FROM form_rows f JOIN member_rows m ON f.key = m.parent_key
  WHERE f.hhid IS NOT NULL AND m.extid IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.hhid AS h1, b.hhid AS h2 FROM links a JOIN links b ON a.extid = b.extid AND a.hhid <> b.hhid),
reach(h, r) AS (
  SELECT h1, h1 FROM pairs
  UNION
  SELECT reach.h, pairs.h2 FROM reach JOIN pairs ON reach.r = pairs.h1),
comp AS (SELECT h AS hhid, min(r) AS component FROM reach GROUP BY h)
SELECT hhid, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
