SELECT customer_id, sequence, COUNT(*) AS events,
       COUNT(DISTINCT ROW(name, country, email, operation)) AS distinct_images,
       bool_or(COALESCE(operation = 'DELETE', false)) AS has_delete
FROM cdc WHERE customer_id IS NOT NULL AND sequence IS NOT NULL
GROUP BY customer_id, sequence HAVING COUNT(*) > 1
