SELECT 'orders' AS feed, source_file AS file, COUNT(*) AS rows FROM order_feed GROUP BY source_file
UNION ALL
SELECT 'status', source_file, COUNT(*) FROM status_feed GROUP BY source_file
UNION ALL
SELECT 'customers', source_file, COUNT(*) FROM customer_cdc_feed GROUP BY source_file
