SELECT order_id, status, status_timestamp,
       CAST(floor((epoch(t.as_of) - epoch(status_timestamp)) / 86400) AS BIGINT) AS age_days
FROM latest_status, (SELECT MAX(status_timestamp) AS as_of FROM status_silver) t
WHERE status IN ('CREATED', 'SHIPPED') AND status_timestamp < t.as_of - INTERVAL 7 DAYS
