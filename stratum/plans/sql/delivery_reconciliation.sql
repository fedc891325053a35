, reported AS (
    SELECT f.order_id, min(t.status_timestamp) AS reported_at
    FROM (SELECT DISTINCT order_id FROM status_feed WHERE status = 'DELIVERED' AND order_id IS NOT NULL) f
    LEFT JOIN status_typed t ON t.order_id = f.order_id AND t.status = 'DELIVERED' GROUP BY f.order_id),
scanned AS (
    SELECT order_id, min(
               CASE WHEN regexp_matches(trim(delivered_timestamp),
                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                    THEN TRY_CAST(replace(trim(delivered_timestamp), 'T', ' ') AS TIMESTAMP) END) AS scanned_at
    FROM delivery_feed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, CASE WHEN s.order_id IS NULL THEN 'status' WHEN r.order_id IS NULL THEN 'carrier' ELSE 'both' END AS known_to,
       reported_at, scanned_at, scanned_at - reported_at AS scan_delay, l.status AS latest_status
FROM reported r FULL JOIN scanned s USING (order_id) LEFT JOIN latest_status l USING (order_id)
