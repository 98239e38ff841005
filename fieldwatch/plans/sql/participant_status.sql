SELECT m.extid, p.starting_safety_status
FROM member_rows m JOIN participants p ON m.extid = p.extid
WHERE m.path = 'clean-form/safety/safety-repeat_individual.csv'
