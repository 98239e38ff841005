SELECT run_date, extid, most_recent_visit, starting_safety_status
FROM icf_snapshots WHERE run_date IN ('2024-01-05', '2024-01-06')
