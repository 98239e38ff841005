WITH s AS (
  SELECT f.hhid, count(DISTINCT m.extid) AS members
  FROM form_rows f JOIN member_rows m ON f.key = m.parent_key
  WHERE f.path = 'clean-form/safety/safety.csv' AND m.path = 'clean-form/safety/safety-repeat_individual.csv'
  GROUP BY f.hhid)
SELECT CAST(members AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS households
FROM s WHERE hhid IS NOT NULL GROUP BY members
