SELECT status, COUNT(*) AS orders, SUM(amount) AS total_amount FROM full_info GROUP BY status
