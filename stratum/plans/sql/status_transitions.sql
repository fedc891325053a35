SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders FROM (
    SELECT order_id, status AS from_status,
           LEAD(status) OVER (PARTITION BY order_id ORDER BY status_timestamp, status) AS to_status
    FROM status_silver WHERE status IS NOT NULL AND status_timestamp IS NOT NULL)
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
