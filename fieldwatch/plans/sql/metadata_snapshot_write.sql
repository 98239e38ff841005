SELECT '2024-01-31' AS run_date, extid, hhid, cluster, starting_safety_status, starting_efficacy_status, enrolled_date
FROM participants
