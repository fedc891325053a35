, appended AS (
    SELECT 'orders_bronze' AS dataset, run_id, COUNT(*) AS n FROM orders_bronze GROUP BY run_id
    UNION ALL SELECT 'status_bronze', run_id, COUNT(*) FROM status_bronze GROUP BY run_id
    UNION ALL SELECT 'customers_cdc_bronze', r.run_id, COUNT(*) FROM customer_cdc_feed c
        ASOF LEFT JOIN runs r ON timezone('UTC', c.landed_at) < r.started_at GROUP BY r.run_id
    UNION ALL SELECT 'orders_silver', run_id, COUNT(*) FROM orders_silver GROUP BY run_id
    UNION ALL SELECT 'status_silver', run_id, COUNT(*) FROM status_silver GROUP BY run_id
    UNION ALL SELECT 'orders_enriched_silver', run_id, COUNT(*) FROM orders_silver GROUP BY run_id
    UNION ALL SELECT 'full_order_info_gold', run_id, COUNT(*) FROM orders_silver GROUP BY run_id
    UNION ALL SELECT 'gold_orders_by_date', first_run, COUNT(*) FROM (
        SELECT order_date, MIN(run_id) AS first_run FROM orders_silver
        WHERE amount > 0 AND notifications IN ('Y', 'N') GROUP BY order_date) GROUP BY first_run
),
names AS (
    SELECT * FROM (VALUES ('orders_bronze'), ('status_bronze'), ('customers_cdc_bronze'), ('orders_silver'),
                          ('status_silver'), ('orders_enriched_silver'), ('full_order_info_gold'),
                          ('gold_orders_by_date')) AS t(dataset)
),
status_points AS (
    SELECT order_id, run_id, status, status_timestamp FROM (
        SELECT order_id, run_id, status, status_timestamp,
               ROW_NUMBER() OVER (PARTITION BY order_id, run_id
                                  ORDER BY status_timestamp DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM status_silver) WHERE rn = 1
),
status_as_of AS (
    SELECT k, order_id, status FROM (
        SELECT r.run_id AS k, p.order_id, p.status,
               ROW_NUMBER() OVER (PARTITION BY r.run_id, p.order_id
                                  ORDER BY p.status_timestamp DESC NULLS LAST, p.status DESC NULLS LAST) AS rn
        FROM runs r JOIN status_points p ON p.run_id <= r.run_id) WHERE rn = 1
),
order_rows_as_of AS (
    SELECT r.run_id AS k, o.order_id, SUM(o.n) AS n
    FROM runs r JOIN (SELECT order_id, run_id, COUNT(*) AS n FROM orders_silver WHERE order_id IS NOT NULL
                      GROUP BY order_id, run_id) o ON o.run_id <= r.run_id
    GROUP BY r.run_id, o.order_id
),
views AS (
    SELECT o.k, SUM(o.n) FILTER (WHERE s.status = 'DELIVERED') AS delivered,
           SUM(o.n) FILTER (WHERE s.status = 'CANCELLED') AS cancelled
    FROM order_rows_as_of o JOIN status_as_of s ON o.k = s.k AND o.order_id = s.order_id
    GROUP BY o.k
)
SELECT r.run_id, n.dataset, CAST(COALESCE(SUM(a.n), 0) AS BIGINT) AS rows
FROM runs r CROSS JOIN names n LEFT JOIN appended a ON a.dataset = n.dataset AND a.run_id <= r.run_id
GROUP BY r.run_id, n.dataset
UNION ALL
SELECT r.run_id, 'delivered_orders_gold', CAST(COALESCE(v.delivered, 0) AS BIGINT)
FROM runs r LEFT JOIN views v ON v.k = r.run_id
UNION ALL
SELECT r.run_id, 'cancelled_orders_gold', CAST(COALESCE(v.cancelled, 0) AS BIGINT)
FROM runs r LEFT JOIN views v ON v.k = r.run_id
UNION ALL
SELECT r.run_id, 'customers_scd1', CAST(COALESCE(l.live_customers, 0) AS BIGINT)
FROM runs r LEFT JOIN live_by_run l ON l.k = r.run_id
UNION ALL
SELECT r.run_id, 'customers_scd2', CAST(COALESCE(v.versions, 0) AS BIGINT)
FROM runs r LEFT JOIN versions_by_run v ON v.k = r.run_id
