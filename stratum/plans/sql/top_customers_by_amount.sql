SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, orders, total_amount
FROM (SELECT g.customer_id, s.name, COUNT(*) AS orders, SUM(g.amount) AS total_amount
      FROM gold_input g LEFT JOIN scd1 s ON g.customer_id = s.customer_id
      WHERE g.customer_id IS NOT NULL GROUP BY g.customer_id, s.name)
ORDER BY total_amount DESC, customer_id LIMIT 100
