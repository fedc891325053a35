SELECT order_id, status, status_timestamp, processing_time, source_file FROM status_silver
