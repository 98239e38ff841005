WITH latest AS (
  SELECT path, todays_date FROM form_rows
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY submission_date DESC NULLS LAST, todays_date DESC NULLS LAST,
    fields_json DESC NULLS LAST, path DESC NULLS LAST) = 1
)
SELECT path, CASE WHEN regexp_full_match(todays_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
  THEN TRY_CAST(left(todays_date, 10) AS DATE) END AS visit_date, CAST(count(*) AS BIGINT) AS submissions
FROM latest GROUP BY ALL
