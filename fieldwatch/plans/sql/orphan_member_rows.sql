SELECT DISTINCT path, key, parent_key FROM member_rows m
WHERE NOT EXISTS (SELECT 1 FROM form_rows f WHERE f.key = m.parent_key)
