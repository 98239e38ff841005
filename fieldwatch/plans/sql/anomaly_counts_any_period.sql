WITH periods(first_day, last_day) AS (
    VALUES (DATE '2023-10-01', DATE '2024-01-31'), (DATE '2023-12-15', DATE '2024-01-14'),
           (DATE '2024-01-19', DATE '2024-01-25'), (DATE '2024-01-25', DATE '2024-01-25')
), listings AS (
    SELECT form_id, resolution_id, created_date AS day, true AS detected FROM anomaly_detections
    UNION ALL
    SELECT form_id, resolution_id, resolved_date, false FROM anomaly_resolutions
), dated AS (
    SELECT form_id, resolution_id, detected, try_cast(day AS DATE) AS day
    FROM listings
    WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND resolution_id IS NOT NULL
      AND form_id NOT IN ('v0demography', 'v0demography-repeat_individual')
)
SELECT first_day, last_day, form_id,
       count(DISTINCT resolution_id) FILTER (WHERE detected) AS anomalies,
       count(DISTINCT resolution_id) FILTER (WHERE NOT detected) AS resolved
FROM dated JOIN periods ON day BETWEEN first_day AND last_day
GROUP BY first_day, last_day, form_id
