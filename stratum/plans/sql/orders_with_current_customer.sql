SELECT f.order_id, f.order_timestamp, f.customer_id, f.country_code, f.amount, f.status,
       s.name AS customer_name, s.country AS customer_country, s.email AS customer_email
FROM full_info f LEFT JOIN scd1 s ON f.customer_id = s.customer_id
