SELECT 'orders' AS feed, COUNT(*) AS rows,
       COUNT(DISTINCT ROW(order_id, order_timestamp, customer_id, country_code, amount, notifications)) AS distinct_payloads,
       COUNT(*) - COUNT(DISTINCT ROW(order_id, order_timestamp, customer_id, country_code, amount, notifications,
                                     source_file)) AS repeated_in_file,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT source_file) > 1)) AS resent_keys
FROM order_feed
UNION ALL
SELECT 'status', COUNT(*), COUNT(DISTINCT ROW(order_id, status, status_timestamp)),
       COUNT(*) - COUNT(DISTINCT ROW(order_id, status, status_timestamp, source_file)),
       (SELECT COUNT(*) FROM (SELECT order_id FROM status_feed WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT source_file) > 1))
FROM status_feed
UNION ALL
SELECT 'customers', COUNT(*), COUNT(DISTINCT ROW(customer_id, name, country, email, operation, sequence)),
       COUNT(*) - COUNT(DISTINCT ROW(customer_id, name, country, email, operation, sequence, source_file)),
       (SELECT COUNT(*) FROM (SELECT customer_id FROM customer_cdc_feed WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING COUNT(DISTINCT source_file) > 1))
FROM customer_cdc_feed
