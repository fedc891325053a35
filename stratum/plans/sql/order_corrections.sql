SELECT order_id, COUNT(*) AS copies,
       COUNT(DISTINCT ROW(order_timestamp, customer_id, country_code, amount, notifications)) AS versions,
       first(amount ORDER BY landed_at ASC, amount ASC NULLS FIRST) AS first_amount,
       first(amount ORDER BY landed_at DESC, amount DESC NULLS LAST) AS last_amount
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id
HAVING COUNT(DISTINCT ROW(order_timestamp, customer_id, country_code, amount, notifications)) > 1
