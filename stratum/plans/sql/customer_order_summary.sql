SELECT g.customer_id, s.name, g.orders, g.total_amount, g.first_order, g.last_order
FROM (SELECT customer_id, COUNT(*) AS orders, SUM(amount) AS total_amount, MIN(order_timestamp) AS first_order,
             MAX(order_timestamp) AS last_order FROM gold_input GROUP BY customer_id) g
LEFT JOIN scd1 s ON g.customer_id = s.customer_id
