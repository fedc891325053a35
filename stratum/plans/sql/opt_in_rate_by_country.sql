SELECT country_code, COUNT(*) AS orders, COUNT(*) FILTER (WHERE notifications = 'Y') AS opted_in,
       COUNT(*) FILTER (WHERE notifications = 'Y') / COUNT(*) AS opt_in_rate
FROM gold_input GROUP BY country_code
