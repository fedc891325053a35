, latest_orders AS (
    SELECT order_id, country_code FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY landed_at DESC, amount DESC NULLS LAST,
               source_file DESC NULLS LAST, order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
               country_code DESC NULLS LAST, notifications DESC NULLS LAST) AS rn
        FROM order_feed WHERE order_id IS NOT NULL)
    WHERE rn = 1
),
lifecycle AS (
    SELECT order_id,
           MIN(status_timestamp) FILTER (WHERE status = 'CREATED') AS created_at,
           MIN(status_timestamp) FILTER (WHERE status = 'SHIPPED') AS shipped_at,
           MIN(status_timestamp) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
           MIN(status_timestamp) FILTER (WHERE status = 'CANCELLED') AS cancelled_at
    FROM status_silver GROUP BY order_id
)
SELECT o.country_code, COUNT(*) AS orders, COUNT(l.created_at) AS created, COUNT(l.shipped_at) AS shipped,
       COUNT(l.delivered_at) AS delivered, COUNT(l.cancelled_at) AS cancelled,
       COUNT(l.delivered_at) / COUNT(*) AS delivered_share
FROM latest_orders o LEFT JOIN lifecycle l ON o.order_id = l.order_id
GROUP BY o.country_code
