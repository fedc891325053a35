SELECT feed, CAST(landed AS DATE) AS landed_date, COUNT(*) AS rows, COUNT(event) AS timed_rows,
       COUNT(*) FILTER (WHERE epoch(landed) - epoch(event) > 172800) AS late_rows,
       CAST(MAX(floor(epoch(landed) - epoch(event))) AS BIGINT) AS max_lag_seconds
FROM (
    SELECT 'orders' AS feed, timezone('UTC', landed_at) AS landed,
           CASE WHEN regexp_matches(trim(order_timestamp),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                THEN TRY_CAST(replace(trim(order_timestamp), 'T', ' ') AS TIMESTAMP) END AS event
    FROM order_feed
    UNION ALL
    SELECT 'status', timezone('UTC', landed_at),
           CASE WHEN regexp_matches(trim(status_timestamp),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                THEN TRY_CAST(replace(trim(status_timestamp), 'T', ' ') AS TIMESTAMP) END
    FROM status_feed)
GROUP BY feed, CAST(landed AS DATE)
