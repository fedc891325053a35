SELECT s.status, COUNT(*) AS pairs,
       AVG(epoch(s.status_timestamp) - epoch(o.order_timestamp)) AS avg_delay_seconds,
       MAX(epoch(s.status_timestamp) - epoch(o.order_timestamp)) AS max_delay_seconds,
       COUNT(*) FILTER (WHERE s.status_timestamp = o.order_timestamp + INTERVAL 1 DAY) AS on_upper_bound
FROM orders_silver o JOIN status_silver s
  ON o.order_id = s.order_id AND s.status_timestamp >= o.order_timestamp
 AND s.status_timestamp <= o.order_timestamp + INTERVAL 1 DAY
GROUP BY s.status
