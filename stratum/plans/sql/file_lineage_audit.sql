, landed AS (
    SELECT 'orders' AS feed, source_file AS file, COUNT(*) AS landed_rows, MAX(timezone('UTC', landed_at)) AS last_at
    FROM order_feed GROUP BY source_file
    UNION ALL
    SELECT 'status', source_file, COUNT(*), MAX(timezone('UTC', landed_at)) FROM status_feed GROUP BY source_file
    UNION ALL
    SELECT 'customers', source_file, COUNT(*), MAX(timezone('UTC', landed_at)) FROM customer_cdc_feed GROUP BY source_file
),
by_base AS (
    SELECT feed, regexp_extract(file, '[^/]*$') AS base, SUM(landed_rows) AS bronze_rows FROM landed GROUP BY 1, 2
)
SELECT l.feed, l.file, r.run_id, l.landed_rows, CAST(b.bronze_rows AS BIGINT) AS bronze_rows
FROM landed l
ASOF LEFT JOIN runs r ON l.last_at < r.started_at
JOIN by_base b ON b.feed = l.feed AND b.base = regexp_extract(l.file, '[^/]*$')
