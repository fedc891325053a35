SELECT r.run_id, COALESCE(l.live_customers, 0) AS live_customers, COALESCE(v.versions, 0) AS versions
FROM runs r
LEFT JOIN live_by_run l ON l.k = r.run_id
LEFT JOIN versions_by_run v ON v.k = r.run_id
