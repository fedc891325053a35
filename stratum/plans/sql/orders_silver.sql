SELECT order_id, order_timestamp, customer_id, country_code, amount, notifications, processing_time,
       source_file, order_date
FROM orders_silver
