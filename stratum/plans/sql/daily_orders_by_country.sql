SELECT g.order_date, g.country_code, l.country_name, g.orders, g.total_amount
FROM (SELECT order_date, country_code, COUNT(*) AS orders, SUM(amount) AS total_amount
      FROM gold_input GROUP BY order_date, country_code) g
LEFT JOIN lookup l ON g.country_code = l.country_code
