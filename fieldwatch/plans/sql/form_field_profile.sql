WITH r AS (
  SELECT row_number() OVER () AS rid, path, fields_json FROM form_rows
  WHERE json_valid(fields_json) AND json_type(fields_json) = 'OBJECT'),
kv AS (
  SELECT r.rid, r.path, j.key, arg_max(j.type, j.id) AS t
  FROM r, json_each(r.fields_json) AS j GROUP BY r.rid, r.path, j.key)
SELECT path, key AS field, CAST(count(*) AS BIGINT) AS rows_present,
  CAST(count(*) FILTER (WHERE t <> 'NULL') AS BIGINT) AS rows_filled
FROM kv GROUP BY path, key
