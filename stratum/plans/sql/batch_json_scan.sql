SELECT order_id, order_timestamp, customer_id, country_code, amount, notifications,
       regexp_extract(source_file, '[^/]*$') AS source_file
FROM order_feed
