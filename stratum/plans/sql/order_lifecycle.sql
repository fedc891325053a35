SELECT order_id,
       MIN(status_timestamp) FILTER (WHERE status = 'CREATED') AS created_at,
       MIN(status_timestamp) FILTER (WHERE status = 'SHIPPED') AS shipped_at,
       MIN(status_timestamp) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
       MIN(status_timestamp) FILTER (WHERE status = 'CANCELLED') AS cancelled_at,
       COUNT(*) AS events
FROM status_silver GROUP BY order_id
