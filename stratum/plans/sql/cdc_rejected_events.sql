SELECT customer_id, name, country, email, operation, sequence, source_file,
       CASE WHEN customer_id IS NULL THEN 'missing_key' ELSE 'missing_sequence' END AS reason
FROM cdc WHERE customer_id IS NULL OR sequence IS NULL
