SELECT 'orders_silver' AS dataset, 'valid_notifications' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE notifications IN ('Y', 'N')) AS passed,
       COUNT(*) FILTER (WHERE notifications IS NULL OR notifications NOT IN ('Y', 'N')) AS failed FROM orders_bronze
UNION ALL
SELECT 'orders_silver', 'valid_customer_id', 'drop', COUNT(customer_id), COUNT(*) - COUNT(customer_id) FROM orders_bronze
UNION ALL
SELECT 'status_silver', 'valid_order_id', 'drop', COUNT(order_id), COUNT(*) - COUNT(order_id) FROM status_bronze
UNION ALL
SELECT 'status_silver', 'known_status', 'warn',
       COUNT(*) FILTER (WHERE status IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED')),
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
FROM status_bronze
