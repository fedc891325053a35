SELECT 'orders' AS dataset, source_file, order_id, 'order_timestamp' AS column_name,
       order_timestamp AS raw_value FROM order_feed
WHERE order_timestamp IS NOT NULL AND NOT COALESCE(regexp_matches(trim(order_timestamp),
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
      AND TRY_CAST(replace(trim(order_timestamp), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'status', source_file, order_id, 'status_timestamp', status_timestamp FROM status_feed
WHERE status_timestamp IS NOT NULL AND NOT COALESCE(regexp_matches(trim(status_timestamp),
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
      AND TRY_CAST(replace(trim(status_timestamp), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
