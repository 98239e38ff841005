SELECT f.hhid, CAST(count(DISTINCT m.extid) AS BIGINT) AS members
FROM form_rows f JOIN member_rows m ON f.key = m.parent_key
WHERE f.path = 'clean-form/safety/safety.csv' AND m.path = 'clean-form/safety/safety-repeat_individual.csv'
GROUP BY f.hhid
