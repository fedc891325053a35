SELECT o.order_id, o.order_timestamp, s.status_timestamp, s.status, o.customer_id, o.country_code, o.amount,
       s.status_timestamp - o.order_timestamp AS status_delay
FROM orders_silver o JOIN status_silver s
  ON o.order_id = s.order_id AND s.status_timestamp >= o.order_timestamp
 AND s.status_timestamp <= o.order_timestamp + INTERVAL 1 DAY
