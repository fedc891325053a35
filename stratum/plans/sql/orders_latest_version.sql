SELECT order_id,
       CASE WHEN regexp_matches(trim(order_timestamp),
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
            THEN TRY_CAST(replace(trim(order_timestamp), 'T', ' ') AS TIMESTAMP) END AS order_timestamp,
       customer_id, country_code, amount, notifications, source_file
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY landed_at DESC, amount DESC NULLS LAST,
             source_file DESC NULLS LAST, order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
             country_code DESC NULLS LAST, notifications DESC NULLS LAST) AS rn
      FROM order_feed WHERE order_id IS NOT NULL)
WHERE rn = 1
