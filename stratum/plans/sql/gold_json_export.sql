SELECT order_date, COUNT(*) AS total_orders, SUM(amount) AS total_amount, AVG(amount) AS avg_order_amount,
       MAX(amount) AS max_order_amount
FROM gold_input GROUP BY order_date
